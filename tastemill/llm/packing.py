"""Sequence packing: concatenate documents into one token stream and split it into fixed-length sequences.

Pass 1 tokenizes each partition locally and stores the token ids with partition-local offsets.
Prefix sums over the partition totals convert these to global offsets, and pass 2 splits at every
multiple of the sequence length. No text or tokens are shuffled, and only the last sequence can be partial.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.buffers import SLICE_BYTES, slice_ranges, to_utf8_buffer
from tastemill.llm.corpus import repartition_small_corpus, text_or_empty
from tastemill.llm.tokenizing import DocumentEncoder, Vocabulary
from tastemill.operators.joins import join_summary
from tastemill.sources.scratch import materialize


@dataclass(frozen=True)
class Layout:
    """Sequence format: end-of-document token id, length in tokens, and bytes per little-endian token id."""

    end_id: int
    length: int = 2048
    id_bytes: int = 4

    def __post_init__(self):
        if (
            self.length < 1
            or self.id_bytes not in (2, 4)
            or not 0 <= self.end_id < 256**self.id_bytes
        ):
            raise ValueError(
                f"a sequence needs a positive length and ids of 2 or 4 bytes: {self}"
            )


def token_stream(docs: DataFrame, vocabulary: Vocabulary, layout: Layout) -> DataFrame:
    """Tokenize documents, returning doc_id, doc_offset (in the stream), doc_tokens, ids (binary) and their doc_crc32.

    Documents keep their storage order. A null or empty text yields only the end-of-document token.
    Each row is a separate document, so rows with a null or duplicate doc_id are all packed and can
    be distinguished by doc_offset. Other columns are ignored.
    """
    # Workers reuse their copy of a broadcast across tasks, which preserves the encoder and its word cache.
    encoder_cache = docs.sparkSession.sparkContext.broadcast([])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoder_cache.value:
            encoder_cache.value.append(
                DocumentEncoder(vocabulary, layout.end_id, layout.id_bytes)
            )
        (encoder,), total_tokens = encoder_cache.value, 0
        for batch in batches:
            for row_slice in slice_ranges(batch["text"], 2 * SLICE_BYTES):
                ids = encoder(batch["text"][row_slice])
                offsets = total_tokens + to_utf8_buffer(ids)[1] // layout.id_bytes
                total_tokens = offsets[-1]
                columns = [
                    batch["doc_id"][row_slice],
                    offsets[:-1],
                    offsets[1:] - offsets[:-1],
                    ids.cast(pa.binary()),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "local_offset", "doc_tokens", "ids"]
                )

    texts = repartition_small_corpus(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    encoded = texts.mapInArrow(
        encode_batches, "doc_id LONG, local_offset LONG, doc_tokens LONG, ids BINARY"
    )
    # Materialize so the offsets stay valid after executor loss.
    materialized = materialize(
        encoded.withColumns(
            {"part": F.spark_partition_id(), "doc_crc32": F.crc32("ids")}
        ),
        compression="zstd",
    )
    totals = materialized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias(
            "part_offset"
        ),
    )
    doc_offset = (F.col("part_offset") + F.col("local_offset")).alias("doc_offset")
    return join_summary(materialized, partition_offsets, "part").select(
        "doc_id", doc_offset, "doc_tokens", "ids", "doc_crc32"
    )


def split_at_sequence_boundaries(stream: DataFrame, layout: Layout) -> DataFrame:
    """Return one boundary record per document segment in a sequence; long documents have multiple segments.

    Columns: doc_id, doc_offset, doc_tokens, sequence_id, offset (in the sequence), start (in the
    document), length and ids.
    """
    seq_length = layout.length
    id_bytes = layout.id_bytes
    sequence_ids_sql = f"sequence(doc_offset DIV {seq_length}, (doc_offset + doc_tokens - 1) DIV {seq_length})"
    global_start = F.greatest("doc_offset", F.col("sequence_id") * seq_length)
    global_end = F.least(
        F.col("doc_offset") + F.col("doc_tokens"),
        (F.col("sequence_id") + 1) * seq_length,
    )
    start = global_start - F.col("doc_offset")
    length = global_end - global_start
    return stream.withColumn("sequence_id", F.explode(F.expr(sequence_ids_sql))).select(
        "doc_id",
        "doc_offset",
        "doc_tokens",
        "sequence_id",
        (global_start % seq_length).alias("offset"),
        start.alias("start"),
        length.alias("length"),
        F.substring(
            "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
        ).alias("ids"),
    )


def tokenize_and_pack(
    docs: DataFrame, vocabulary: Vocabulary, layout: Layout
) -> DataFrame:
    """Tokenize and pack ``docs``. See ``token_stream`` for edge cases and ``split_at_sequence_boundaries`` for the schema."""
    return split_at_sequence_boundaries(token_stream(docs, vocabulary, layout), layout)


def assemble_sequences(pieces: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, ids, and boundaries (offset, length, doc_id, start).

    The last sequence is padded with the end-of-document token unless its length is a power of two.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids,
        layout.length * layout.id_bytes,
        F.lit(layout.end_id.to_bytes(layout.id_bytes, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )
