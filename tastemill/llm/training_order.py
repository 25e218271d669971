"""Write token shards in training order, so trainers can read sequentially and resume from any position.

Documents are packed into sequences, and a keyed Feistel permutation assigns each sequence a slot
in the training order. A shard is a range of slots, written as raw little-endian ids with a fixed
stride: slot s is stored in shard s // shard_sequences, at byte offset (s % shard_sequences) * stride.

    manifest.json      the layout, key, totals and corpus checksum; written first
    shard-000000.bin   token data; each shard is written atomically
    index/             a table: slot, shard, byte_offset, sequence_id, n_tokens, ids_crc32, doc_ids, doc_starts
"""

import json
import math
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import run_starts, to_numpy, rebatch_by_key
from tastemill.llm.buffers import to_utf8_buffer
from tastemill.llm.packing import Layout, split_at_sequence_boundaries, token_stream
from tastemill.llm.permutation import permute
from tastemill.llm.tokenizing import Vocabulary
from tastemill.operators.frames import shuffle_partitions
from tastemill.session import configured
from tastemill.sources import files, scratch
from tastemill.sources.table import Table

INDEX_SCHEMA = (
    "slot LONG, shard LONG, byte_offset LONG, sequence_id LONG, n_tokens LONG, ids_crc32 LONG, "
    "doc_ids ARRAY<LONG>, doc_starts ARRAY<LONG>"
)
FREE_SHUFFLE_AFTER_EACH_JOB = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


@dataclass(frozen=True, kw_only=True)
class Manifest(Layout):
    key: int
    shard_sequences: int
    passes: int
    n_tokens: int
    checksum: int

    @property
    def stride(self) -> int:
        return self.length * self.id_bytes

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)


def write_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    layout: Layout,
    path: str,
    key: int = 0,
    shard_sequences: int = 8192,
    passes: int = 2,
) -> DataFrame:
    """Write the packed sequences to ``path`` in the order determined by ``key``, and return the index.

    The shards are written in ``passes`` jobs, so executor disks hold the tokens of only one pass
    at a time. Rerunning an interrupted job skips completed passes. Raises ``FileExistsError`` if the
    directory contains unrelated files, or shards written from different documents or parameters.
    ``path`` must be writable by PyArrow.

    Null or empty text produces only the end id, long text spans multiple sequences, and rows with null
    or duplicate ids are all written. The single partial sequence is padded with the end id. Empty
    input produces a manifest, no shards and an empty index. Other columns are ignored.
    """
    if shard_sequences < 1 or passes < 1:
        raise ValueError("shard_sequences and passes must be positive")
    spark = docs.sparkSession
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
    names = files.list_children(spark, path)
    if "manifest.json" not in names and not all(
        name.endswith(".draft") for name in names
    ):
        raise FileExistsError(f"{path} holds files that are not shards")
    with scratch.scope(spark):
        stream = token_stream(docs, vocabulary, layout)
        totals = stream.agg(
            F.sum("doc_tokens").alias("n_tokens"),
            F.bit_xor(F.xxhash64("doc_id", "doc_offset", "doc_crc32")).alias(
                "checksum"
            ),
        ).fillna(0)
        shard_config = {
            "key": key,
            "shard_sequences": shard_sequences,
            "passes": passes,
        }
        manifest = Manifest(**asdict(layout), **shard_config, **totals.first().asDict())
        if "manifest.json" not in names:
            files.create_text(
                spark, f"{path}/manifest.json", json.dumps(asdict(manifest), indent=2)
            )
        elif read_manifest(uri) != manifest:
            raise FileExistsError(
                f"{path} holds shards of other documents or parameters"
            )

        pieces = _with_slots(split_at_sequence_boundaries(stream, layout), manifest)
        shards_per_pass = max(1, math.ceil(manifest.n_shards / passes))
        index = Table(spark, f"{path}/index")
        for batch_id, first_shard in enumerate(
            range(0, manifest.n_shards or 1, shards_per_pass)
        ):
            if batch_id > index.last_batch():
                with configured(spark, FREE_SHUFFLE_AFTER_EACH_JOB):
                    index.append(
                        _write_range(
                            pieces,
                            range(first_shard, first_shard + shards_per_pass),
                            manifest,
                            uri,
                        ),
                        batch_id,
                    )
    return index.read()


def read_manifest(path: str) -> Manifest:
    filesystem, directory = _resolve_filesystem(path)
    with filesystem.open_input_stream(f"{directory}/manifest.json") as source:
        return Manifest(**json.loads(source.read()))


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Intended for trainers; runs no Spark job."""
    manifest, (filesystem, directory) = read_manifest(path), _resolve_filesystem(path)
    first_shard, n_skipped = divmod(
        min(first_slot, manifest.n_sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.n_shards):
        with filesystem.open_input_file(_shard_path(directory, shard)) as source:
            source.seek(n_skipped * manifest.stride if shard == first_shard else 0)
            while record := source.read(manifest.stride):
                yield np.frombuffer(record, f"<u{manifest.id_bytes}")


def _with_slots(pieces: DataFrame, manifest: Manifest) -> DataFrame:
    """Add the ``slot`` column, the position of each piece's sequence in the training order.

    Uses ``mapInArrow`` because the planner would evaluate a scalar UDF before the token ids are
    sliced, while each piece still holds its entire document.
    """

    def add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permute(
                to_numpy(batch["sequence_id"]), manifest.n_sequences, manifest.key
            )
            yield batch.append_column("slot", pa.array(slots))

    schema = "sequence_id LONG, offset LONG, doc_id LONG, ids BINARY, slot LONG"
    return pieces.select("sequence_id", "offset", "doc_id", "ids").mapInArrow(
        add_slots, schema
    )


def _write_range(
    pieces: DataFrame, shards: range, manifest: Manifest, uri: str
) -> DataFrame:
    """Return a DataFrame of index rows that writes the given range of shards when evaluated.

    Slots are dense, so partitioning by equal ranges of whole shards is balanced without sampling.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, directory = _resolve_filesystem(uri)
        for shard, shard_batches in groupby(
            _batch_by_shard(batches, manifest), key=lambda pair: pair[0]
        ):
            # Writes are idempotent: every task attempt produces the same bytes, so rename order does not matter.
            temp_path = f"{directory}/.{shard}-{uuid.uuid4().hex}.draft"
            with filesystem.open_output_stream(temp_path) as sink:
                for _, batch in shard_batches:
                    yield _append_sequences(sink, batch, manifest)
            filesystem.move(temp_path, _shard_path(directory, shard))

    n_tasks = min(len(shards), shuffle_partitions(pieces.sparkSession))
    shard_expr = f"(slot DIV {manifest.shard_sequences} - {shards.start})"
    return (
        pieces.filter(f"{shard_expr} BETWEEN 0 AND {len(shards) - 1}")
        .repartitionById(
            n_tasks, F.expr(f"int({shard_expr} * {n_tasks} DIV {len(shards)})")
        )
        .sortWithinPartitions("slot", "offset")
        .mapInArrow(write_partition, INDEX_SCHEMA)
    )


def _batch_by_shard(
    batches: Iterable[pa.RecordBatch], manifest: Manifest
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rebatch sorted pieces into (shard, batch) pairs, each containing complete sequences from a single shard."""
    for batch in rebatch_by_key(batches, ["slot"]):
        shards = to_numpy(batch["slot"]) // manifest.shard_sequences
        starts = run_starts(shards).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield int(shards[start]), batch[start:stop]


def _append_sequences(
    sink: pa.NativeFile, pieces: pa.RecordBatch, manifest: Manifest
) -> pa.RecordBatch:
    """Write complete sequences to ``sink`` and return their index rows."""
    sequence_starts = run_starts(to_numpy(pieces["slot"]))
    slots = to_numpy(pieces["slot"])[sequence_starts]
    piece_bounds = np.append(sequence_starts, len(pieces)).astype(np.int32)
    data, byte_bounds = to_utf8_buffer(pieces["ids"])
    id_bounds = byte_bounds[piece_bounds] // manifest.id_bytes
    pad_positions = np.repeat(id_bounds[1:], manifest.length - np.diff(id_bounds))
    records = np.insert(
        data.view(f"<u{manifest.id_bytes}"), pad_positions, manifest.end_id
    ).reshape(-1, manifest.length)
    sink.write(records.ravel().view(np.uint8))
    return pa.record_batch(
        {
            "slot": slots,
            "shard": slots // manifest.shard_sequences,
            "byte_offset": slots % manifest.shard_sequences * manifest.stride,
            "sequence_id": pieces["sequence_id"].take(sequence_starts),
            "n_tokens": np.diff(id_bounds),
            "ids_crc32": np.fromiter(map(zlib.crc32, records), np.int64),
            "doc_ids": pa.ListArray.from_arrays(piece_bounds, pieces["doc_id"]),
            "doc_starts": pa.ListArray.from_arrays(piece_bounds, pieces["offset"]),
        }
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/shard-{shard:06d}.bin"
