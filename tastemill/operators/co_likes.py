"""Item-based collaborative filtering: items are similar if the same users like them."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill import settings
from tastemill.functions.arrays import (
    lengths_to_offsets,
    expand_ranges,
    flatten_with_row_indices,
    split_by_cost,
    run_starts,
    to_numpy,
)
from tastemill.functions.ratings import is_liked
from tastemill.functions.vectors import score_desc
from tastemill.operators.frames import estimate_partition_count
from tastemill.operators.joins import join_dimension, filter_by_keys
from tastemill.operators.ratings import get_rated_pairs
from tastemill.operators.recommend import REPORT_LENGTH
from tastemill.operators.search import hash_to_group
from tastemill.operators.windows import top_k_per_group
from tastemill.sources.scratch import materialize

MIN_COMMON = 3
# Maximum number of users tracked in a BIGINT bitmask, at one bit per user.
MAX_BITMASK_USERS = 62
# Number of counter increments that a task applies per batch.
INCREMENTS_PER_BATCH = 1 << 20


def extract_likes(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct (user_id, item_id) pairs with at least one positive rating, for catalog items only."""
    return filter_by_keys(
        ratings.filter(is_liked()).select("user_id", "item_id"), catalog, "item_id"
    ).distinct()


def find_co_liked_items(
    likes: DataFrame, k: int = REPORT_LENGTH, min_common: int = MIN_COMMON
) -> DataFrame:
    """Find each item's top ``k`` neighbours by cosine similarity of likes, requiring ``min_common`` shared likers."""
    pairs = count_common_likers(likes, min_common).withColumn(
        "similarity",
        F.col("n_common")
        / F.sqrt(F.col("likers_a").cast("double") * F.col("likers_b")),
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item_id, neighbor_id)", "*"
    )
    neighbours = top_k_per_group(
        symmetric_pairs,
        "item_id",
        [score_desc("similarity"), "neighbor_id"],
        k,
        "neighbor_rank",
    )
    return neighbours.select(
        "item_id", "neighbor_rank", "neighbor_id", "n_common", "similarity"
    )


def recommend_by_neighbours(
    ratings: DataFrame,
    catalog: DataFrame,
    users: DataFrame,
    k: int = REPORT_LENGTH,
    n_neighbours: int = REPORT_LENGTH,
) -> DataFrame:
    """Rank each user's unseen items by total similarity to the user's liked items. No trained model is required."""
    neighbours = materialize(
        find_co_liked_items(extract_likes(ratings, catalog), n_neighbours)
    )
    history = materialize(get_rated_pairs(ratings, users, is_liked().alias("liked")))
    candidates = (
        join_dimension(
            history.filter("liked"), neighbours, "item_id", fan_out=n_neighbours
        )
        .groupBy("user_id", F.col("neighbor_id").alias("item_id"))
        .agg(F.sum("similarity").alias("score"))
        .join(history, ["user_id", "item_id"], "left_anti")
    )
    recommendations = top_k_per_group(
        candidates, "user_id", [score_desc("score"), "item_id"], k, "rec_rank"
    )
    return recommendations.select("user_id", "rec_rank", "item_id", "score")


def count_common_likers(likes: DataFrame, min_common: int = MIN_COMMON) -> DataFrame:
    """Return (item_a, likers_a, item_b, likers_b, n_common) once per pair with at least ``min_common`` shared likers.

    Per-user item pairs are never exploded into rows. Items are hashed into tiles, each user's likes
    are split into one bounded basket per tile, and tasks accumulate one co-occurrence matrix per
    tile pair. The ``min_common - 1`` most active users, who generate the most pairs, are excluded
    from this step: every qualifying pair has at least one other liker, so their contribution can
    be added afterwards from per-item bitmasks. The counts are exact.
    """
    if min_common < 1:
        raise ValueError("min_common must be at least 1")
    likes = materialize(likes)
    users_by_activity = (
        likes.groupBy("user_id").count().orderBy(F.desc("count"), "user_id")
    )
    bitmask_user_ids = [
        row["user_id"]
        for row in users_by_activity.take(min(min_common - 1, MAX_BITMASK_USERS))
    ]
    items, n_tiles, tile_width = _assign_item_tiles(likes, bitmask_user_ids, min_common)

    baskets = (
        join_dimension(
            likes.filter(~F.col("user_id").isin(bitmask_user_ids)),
            items.select("item_id", "code"),
            "item_id",
        )
        .groupBy("user_id", (F.col("code") % n_tiles).alias("tile"))
        .agg(
            F.collect_list(F.floor(F.col("code") / n_tiles).cast("int")).alias("slots")
        )
    )
    pair_counts = (
        _count_cooccurrences(baskets, n_tiles, tile_width)
        .groupBy("code_a", "code_b")
        .agg(F.sum("n").alias("tallied"))
    )
    for suffix in "ab":
        aliased_items = items.toDF(
            f"item_{suffix}", f"likers_{suffix}", f"bits_{suffix}", f"code_{suffix}"
        )
        pair_counts = pair_counts.join(aliased_items, f"code_{suffix}")
    n_common = F.col("tallied") + F.bit_count(
        F.col("bits_a").bitwiseAND(F.col("bits_b"))
    )
    pairs = pair_counts.select(
        "item_a", "likers_a", "item_b", "likers_b", n_common.alias("n_common")
    )
    return pairs.filter(F.col("n_common") >= min_common)


def _assign_item_tiles(
    likes: DataFrame, bitmask_user_ids: list[int], min_common: int
) -> tuple[DataFrame, int, int]:
    """Return (item_id, likers, bits, code) for items with enough likers, plus the tile count and tile width.

    An item's code is ``slot * n_tiles + tile``, where ``slot`` is its index within the tile.
    """
    user_bit = sum(
        (
            F.when(F.col("user_id") == user_id, 1 << index).otherwise(0)
            for index, user_id in enumerate(bitmask_user_ids)
        ),
        F.lit(0),
    )
    item_stats = likes.groupBy("item_id").agg(
        F.count("*").alias("likers"), F.bit_or(user_bit.cast("long")).alias("bits")
    )
    item_stats = item_stats.filter(F.col("likers") >= min_common)
    n_tiles = max(
        1,
        math.ceil(
            item_stats.count() / settings.CO_LIKE_TILE_ITEMS.get(likes.sparkSession)
        ),
    )
    tile = hash_to_group(n_tiles, "item_id")
    slot = (
        F.row_number().over(Window.partitionBy(tile).orderBy("item_id")).cast("long")
        - 1
    )
    items = materialize(item_stats.withColumn("code", slot * n_tiles + tile))
    return items, n_tiles, (items.agg(F.max("code")).first()[0] or 0) // n_tiles + 1


def _count_cooccurrences(
    baskets: DataFrame, n_tiles: int, tile_width: int
) -> DataFrame:
    """Return partial counts (code_a, code_b, n). Each tile pair is salted by user to spread it across tasks."""
    n_tasks = estimate_partition_count(baskets)
    n_salts = max(1, n_tasks // (n_tiles * (n_tiles + 1) // 2))
    tile_pair_index = F.expr("tile_b * (tile_b + 1) DIV 2 + tile_a")
    partition_id = (
        tile_pair_index * n_salts + hash_to_group(n_salts, "user_id")
    ) % n_tasks

    def count_partition_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (tile_a, tile_b), tile_pair_batches in groupby(
            _batch_by_tile_pair(batches, n_tiles), key=lambda entry: entry[0]
        ):
            counters = np.zeros(tile_width * tile_width, dtype=np.int64)
            for _, batch in tile_pair_batches:
                _add_product(counters, batch["slots_a"], batch["slots_b"], tile_width)
            nonzero_indices = np.flatnonzero(counters)
            slot_a, slot_b = np.divmod(nonzero_indices, tile_width)
            counts = {
                "code_a": slot_a * n_tiles + tile_a,
                "code_b": slot_b * n_tiles + tile_b,
                "n": counters[nonzero_indices],
            }
            yield pa.record_batch(counts).filter((tile_a != tile_b) | (slot_a < slot_b))

    return (
        baskets.toDF("user_id", "tile_a", "slots_a")
        .join(baskets.toDF("user_id", "tile_b", "slots_b"), "user_id")
        .filter("tile_a <= tile_b")
        .repartitionById(n_tasks, partition_id.cast("int"))
        .select("tile_a", "tile_b", "slots_a", "slots_b")
        .sortWithinPartitions("tile_a", "tile_b")
        .mapInArrow(count_partition_pairs, "code_a BIGINT, code_b BIGINT, n BIGINT")
    )


def _batch_by_tile_pair(
    batches: Iterable[pa.RecordBatch], n_tiles: int
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        tile_pair_keys = to_numpy(batch["tile_a"]) * n_tiles + to_numpy(batch["tile_b"])
        for start, stop in pairwise([*run_starts(tile_pair_keys), len(tile_pair_keys)]):
            yield divmod(int(tile_pair_keys[start]), n_tiles), batch[start:stop]


def _add_product(
    counters: np.ndarray, baskets_a: pa.Array, baskets_b: pa.Array, tile_width: int
) -> None:
    """Add ``A.T @ B`` to ``counters`` in place, where the baskets are the rows of sparse binary matrices A and B.

    Only nonzero entries are processed.
    """
    (row_indices_a, slots_a), (row_indices_b, slots_b) = flatten_with_row_indices(
        baskets_a
    ), flatten_with_row_indices(baskets_b)
    row_starts = to_numpy(slots_a).astype(np.int64) * tile_width
    columns = to_numpy(slots_b)
    sizes = np.bincount(row_indices_b, minlength=len(baskets_b))
    offsets = lengths_to_offsets(sizes)[row_indices_a]
    sizes = sizes[row_indices_a]
    for chunk in split_by_cost(sizes, INCREMENTS_PER_BATCH):
        chunk_columns = columns[expand_ranges(offsets[chunk], sizes[chunk])]
        np.add.at(
            counters, np.repeat(row_starts[chunk], sizes[chunk]) + chunk_columns, 1
        )
