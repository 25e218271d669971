"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002) and anchor-point covering.

Anchors are the codewords of the perfect Hamming code of length 31, which has covering radius 1:
every 31-bit block is within one bit of exactly one anchor, its home anchor. Each half of a
fingerprint supplies one block, and two fingerprints within Hamming distance d are within
t = d // 2 in at least one block. Replicating a fingerprint to every anchor within 1 + t bits of its
blocks therefore co-locates it with each neighbour at that neighbour's home anchor (Afrati et al.,
2012), so no pair is missed. For d = 3 the replication factor is 32, over 134 million anchors; a
single code over all 64 bits would need hundreds of replicas to distribute the data as widely.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tastemill.functions.arrays import (
    is_run_start,
    expand_ranges,
    flatten_with_row_indices,
    split_by_cost,
    to_numpy,
    rebatch_by_key,
)
from tastemill.llm.components import EDGE_SCHEMA, component_roots, star_edges
from tastemill.llm.corpus import (
    WORD_PATTERN,
    evaluate_once,
    doc_key,
    lower_ascii,
    filter_documents_by_key,
    repartition_small_corpus,
    sliding_windows,
    text_or_empty,
)
from tastemill.operators.frames import create_local_dataframe
from tastemill.operators.joins import join_dimension, join_summary, with_size_stats
from tastemill.operators.windows import top_k_per_group
from tastemill.settings import Setting
from tastemill.sources.scratch import materialize

CHECK_BITS = 5
BLOCK_BITS = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
# Larger distances would need over ten thousand replicas per fingerprint.
MAX_DISTANCE = 7
# Anchors with more fingerprints than this are split into tiles of about this size; each task compares two tiles.
TILE_ROWS = Setting("spark.tastemill.simhashTileRows", 2_048)
# Approximate number of fingerprints sampled per full tile when estimating anchor sizes.
SAMPLED_ROWS_PER_TILE = 64
# Number of candidate pairs a task holds in memory at a time.
PAIRS_PER_BATCH = 1 << 20
# Number of shingle hashes and counters a task holds in memory during the bitwise majority vote.
VOTES_PER_BATCH = 1 << 18


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's doc_key and SimHash fingerprint, whose bits are those set in over half of its shingle hashes.

    Shingles are ``shingle_words``-word windows over the full text, ASCII-lowercased, joined by spaces and
    hashed with XXH64 (seed 42). A shorter text is a single shingle; a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def hash_shingles(words: Column) -> Column:
        n_shingles = F.greatest(
            F.size(words) - shingle_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            sliding_windows(words, shingle_words, n_shingles),
            lambda shingle: F.xxhash64(
                F.concat_ws(" ", *(shingle[str(i)] for i in range(shingle_words)))
            ),
        )

    hashes = evaluate_once(
        F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD_PATTERN), 0),
        hash_shingles,
    )
    fingerprint = F.arrow_udf(_fingerprint_batches, LongType())(hashes).alias(
        "fingerprint"
    )
    return repartition_small_corpus(docs.select("doc_id", "text")).select(
        doc_key().alias("doc_key"), fingerprint
    )


def near_duplicate_edges(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges (high, low) with the same connected components as all pairs within ``max_distance`` bits.

    Fingerprints are deduplicated first and each task emits a spanning forest of its matches, so the
    edge count is linear rather than quadratic in the group size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    skewed_anchors = _find_skewed_anchors(distinct, max_distance)
    assignments = join_summary(
        assign_anchors(distinct, max_distance), skewed_anchors, "anchor", "left"
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint", "anchor"), n_tiles)
    other_tile = F.col("other")
    cells = assignments.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).select(
        "anchor",
        (F.least(tile, other_tile) * n_tiles + F.greatest(tile, other_tile)).alias(
            "cell"
        ),
        "fingerprint",
        "is_home",
    )
    partitioned = cells.repartition("anchor", "cell").sortWithinPartitions(
        "anchor", "cell"
    )
    return partitioned.mapInArrow(
        lambda batches: _compare_fingerprints(batches, max_distance), EDGE_SCHEMA
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return doc_id, fingerprint, component_id (the connected component's smallest doc_id), root and doc_key per row.

    ``root`` is the component's smallest fingerprint. It identifies the component even if all its ids
    are null, in which case component_id is null. Null, empty and blank texts have fingerprint zero
    and are matched normally. Duplicate rows are preserved. Other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    roots = component_roots(near_duplicate_edges(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = join_dimension(fingerprints, roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    members = materialize(members.withColumn("doc_id", F.col("doc_key.doc_id")))
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("count")
    )
    labelled = join_dimension(
        members,
        with_size_stats(components.filter("count > 1").drop("count")),
        "root",
        "left",
    )
    component_id = F.coalesce("smallest", "doc_id").alias("component_id")
    return labelled.select("doc_id", "fingerprint", component_id, "root", "doc_key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, with all columns unchanged.

    The row with the smallest doc_id is kept (nulls last); ties are broken by the smaller text hash.
    """
    members = near_duplicates(docs, shingle_words, max_distance)
    return filter_documents_by_key(
        docs,
        top_k_per_group(
            members, "root", [F.asc_nulls_last("doc_id"), "doc_key"], 1, "place"
        ),
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to every anchor within ``COVERING_RADIUS + max_distance // 2`` bits of its blocks."""
    halves = F.array(
        *(
            F.shiftrightunsigned("fingerprint", shift).bitwiseAND(2**BLOCK_BITS - 1)
            for shift in (0, 32)
        )
    )
    blocks = fingerprints.select(
        "fingerprint", F.posexplode(halves).alias("half", "block")
    )
    flip_masks = _flips_by_syndrome(
        fingerprints.sparkSession, COVERING_RADIUS + max_distance // 2
    )
    anchor = F.col("block").bitwiseXOR(F.col("flips")) * 2 + F.col("half")
    return (
        blocks.withColumn("syndrome", _syndrome(F.col("block")))
        .join(F.broadcast(flip_masks), "syndrome")
        .select(
            anchor.alias("anchor"),
            "fingerprint",
            (F.bit_count("flips") <= COVERING_RADIUS).alias("is_home"),
        )
    )


def _syndrome(block: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is zero for codewords."""
    masks = [
        sum(1 << bit for bit in range(BLOCK_BITS) if (bit + 1) >> check_bit & 1)
        for check_bit in range(CHECK_BITS)
    ]
    return sum(
        F.bit_count(block.bitwiseAND(mask)) % 2 * 2**check_bit
        for check_bit, mask in enumerate(masks)
    )


def _flips_by_syndrome(spark: SparkSession, radius: int) -> DataFrame:
    """Build all XOR masks of up to ``radius`` bits (at most 36,457). Each maps blocks with its syndrome to codewords."""
    rows = [
        {
            "syndrome": reduce(xor, (bit + 1 for bit in bits), 0),
            "flips": sum(1 << bit for bit in bits),
        }
        for n_flips in range(radius + 1)
        for bits in combinations(range(BLOCK_BITS), n_flips)
    ]
    return create_local_dataframe(spark, rows, "syndrome INT, flips LONG")


def _find_skewed_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Estimate from a sample which anchors need multiple tiles. Sampling error affects only load balancing."""
    tile_rows = TILE_ROWS.get(fingerprints.sparkSession)
    sample_modulus = max(1, tile_rows // SAMPLED_ROWS_PER_TILE)
    counts = (
        assign_anchors(
            fingerprints.filter(F.xxhash64("fingerprint") % sample_modulus == 0),
            max_distance,
        )
        .groupBy("anchor")
        .count()
    )
    return counts.select(
        "anchor", F.ceil(F.col("count") * sample_modulus / tile_rows).alias("n_tiles")
    ).filter("n_tiles > 1")


def _compare_fingerprints(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each ``is_home`` fingerprint with every fingerprint in its cell, in chunks to bound memory."""
    for batch in rebatch_by_key(batches, ["anchor", "cell"], PAIRS_PER_BATCH // 4):
        is_cell_start = is_run_start(batch, ["anchor", "cell"])
        fingerprints = to_numpy(batch["fingerprint"])
        offsets = np.append(np.flatnonzero(is_cell_start), len(batch))
        home_indices = np.flatnonzero(to_numpy(batch["is_home"]))
        cell_indices = np.cumsum(is_cell_start)[home_indices] - 1
        cell_sizes = np.diff(offsets)[cell_indices]
        high = low = fingerprints[:0]
        for chunk in split_by_cost(cell_sizes, PAIRS_PER_BATCH):
            left = np.repeat(fingerprints[home_indices[chunk]], cell_sizes[chunk])
            right = fingerprints[
                expand_ranges(offsets[cell_indices[chunk]], cell_sizes[chunk])
            ]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left != right)
            high, low = star_edges(
                np.append(high, left[is_match]), np.append(low, right[is_match])
            )
        yield pa.record_batch([high, low], ["high", "low"])


def _fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for hash_lists in batches:
        for chunk in split_by_cost(
            to_numpy(hash_lists.value_lengths()) + 256, VOTES_PER_BATCH
        ):
            yield _majority_bits(hash_lists[chunk])


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each hash list, deriving bit counts from per-byte histograms."""
    row_indices, hashes = flatten_with_row_indices(hash_lists)
    hash_bytes = (
        to_numpy(hashes).astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
    )
    n_rows = len(hash_lists)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    result = np.empty((n_rows, 8), dtype=np.uint8)
    row_indices *= 256
    for byte in range(8):
        counts = np.bincount(
            row_indices + hash_bytes[:, byte], minlength=256 * n_rows
        ).reshape(n_rows, 256)
        result[:, byte] = np.packbits(
            2 * (counts @ byte_to_bits) > counts.sum(axis=1, keepdims=True)
        )
    return pa.array(result.view("<i8").ravel())
