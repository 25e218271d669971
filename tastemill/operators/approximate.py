"""Approximate top-k searches that trade a small loss of recall for much less computation.

All returned scores are exact, and results are independent of partitioning and batching.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import count_prior_duplicates, to_matrix, to_numpy
from tastemill.functions.selection import top_k_dot_products
from tastemill.functions.vectors import TIE_DECIMALS, score_desc
from tastemill.model import FactorModel
from tastemill.operators.als import SEED
from tastemill.operators.frames import shuffle_partitions
from tastemill.operators.recommend import REPORT_LENGTH, filter_to_catalog
from tastemill.operators.search import SearchSpec, find_top_matches
from tastemill.operators.similarity import normalize_factors, find_nearest_neighbors
from tastemill.operators.windows import with_global_row_number, top_k_per_group
from tastemill.sources.scratch import materialize

# Users are assigned to at most 2 ** TASTE_BUCKET_BITS taste buckets.
TASTE_BUCKET_BITS = 6
# Number of orderings searched between recall checks, and number of query users scored per batch.
ORDERINGS_PER_STEP = 4
USERS_PER_BATCH = 128
# Curve segment size as a multiple of ``reach``. A task also reads ``reach`` rows of overlap on either side.
SEGMENT_SIZE_FACTOR = 8


class RecallNotReachedError(RuntimeError):
    """Raised when the search cannot achieve the requested recall within its limits."""


def recommend_from_shortlists(
    model: FactorModel, ratings: DataFrame, catalog: DataFrame, k: int = REPORT_LENGTH
) -> DataFrame:
    """Recommend items to every user from a shortlist of the top-scoring items for their taste bucket.

    The whole catalog remains eligible: a user's shortlist doubles until their recommendations stop
    changing, so users with niche tastes still get relevant items. The speedup grows with catalog size.
    """
    spec = SearchSpec(
        "user_id",
        "item_id",
        "rec_rank",
        k,
        model.rank,
        tastes=taste_bucket_centroids(model.users, model.rank),
    )
    return find_top_matches(
        spec, model.users, filter_to_catalog(model.items, catalog), excluded=ratings
    )


def taste_bucket_centroids(user_factors: DataFrame, rank: int) -> np.ndarray:
    """Return normalized bucket centroids, splitting users at the global mean of the highest-variance dimensions.

    Means are rounded so that floating-point summation order does not affect the result.
    """
    users = normalize_factors(user_factors, "user_id")
    feature_cols = [F.col("features")[index] for index in range(rank)]
    mean_expr, variance_expr = (
        F.array(*(F.round(agg_fn(col), 6) for col in feature_cols))
        for agg_fn in (F.avg, F.var_pop)
    )
    n_users, means, variances = users.agg(
        F.count("*"), mean_expr, variance_expr
    ).first()
    if not n_users:
        return np.ones((1, rank))
    bucket_bits = (
        feature_cols[index] > means[index]
        for index in np.argsort(variances, kind="stable")[-TASTE_BUCKET_BITS:]
    )
    centroids = np.array(
        sorted(row[-1] for row in users.groupBy(*bucket_bits).agg(mean_expr).collect())
    )
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-6
    )


def find_similar_users(
    user_factors: DataFrame,
    rank: int,
    k: int = 10,
    min_recall: float = 0.9,
    reach: int = 512,
    n_probes: int = 200,
    max_reach: int = 1 << 16,
) -> DataFrame:
    """Find each user's ``k`` approximate nearest neighbours by cosine similarity.

    Returns (user_id, neighbor_rank, neighbor_id, similarity).

    Users are sorted along a Z-order curve in a randomly rotated space, and each is compared with
    at least ``reach`` users on either side. Recall is measured against an exact search on a sample
    of about ``n_probes`` users. While it is below ``min_recall``, more orderings are added and
    ``reach`` is doubled. ``max_reach`` bounds task memory; needing more raises
    ``RecallNotReachedError``. Runs of duplicate vectors are segmented like the rest of the curve.
    """
    users = materialize(normalize_factors(user_factors, "user_id"))
    n_users, reach = users.count(), max(reach, k)
    is_probe = (
        F.xxhash64(F.col("user_id").cast("long"), F.lit(SEED))
        % max(1, n_users // n_probes)
        == 0
    )
    exact_neighbours = find_nearest_neighbors(
        users.filter(is_probe), users, "user_id", rank, k, few_queries=True
    )
    thresholds = materialize(
        exact_neighbours.groupBy("user_id").agg(F.min("similarity").alias("bar"))
    )
    neighbours = None
    for first_ordering in itertools.count(0, ORDERINGS_PER_STEP):
        candidates = _neighbours_along_curves(
            users,
            n_users,
            rank,
            range(first_ordering, first_ordering + ORDERINGS_PER_STEP),
            k,
            reach,
        )
        if neighbours is not None:
            candidates = candidates.unionByName(neighbours.drop("neighbor_rank"))
        order_by = [score_desc("similarity"), "neighbor_id"]
        neighbours = materialize(
            top_k_per_group(
                candidates.repartition("user_id").distinct(),
                "user_id",
                order_by,
                k,
                "neighbor_rank",
            )
        )
        is_hit = F.col("similarity") >= F.col("bar") - 10.0**-TIE_DECIMALS
        recall = (
            neighbours.filter(is_probe)
            .join(thresholds, "user_id")
            .agg(F.avg(is_hit.cast("double")))
            .first()[0]
        )
        if recall is None or recall >= min_recall:
            return neighbours.select(
                "user_id", "neighbor_rank", "neighbor_id", "similarity"
            )
        if 2 * reach > max_reach or reach >= n_users:
            raise RecallNotReachedError(
                f"recall is {recall:.2f}, not {min_recall}, at a reach of {reach}"
            )
        reach *= 2


def _neighbours_along_curves(
    users: DataFrame, n_users: int, rank: int, orderings: range, k: int, reach: int
) -> DataFrame:
    """Find candidate neighbours per segment: a row-number range of a curve, extended by ``reach`` on either side."""
    segment_size = SEGMENT_SIZE_FACTOR * reach
    last_segment = max(0, n_users - 1) // segment_size

    def add_z_order_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ordering in orderings:
                positions = _z_order_keys(to_matrix(batch["features"], rank), ordering)
                yield batch.append_column("position", positions).append_column(
                    "ordering", pa.repeat(ordering, batch.num_rows)
                )

    def find_segment_neighbours(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("number")
        query_indices = np.flatnonzero(
            to_numpy(segment["number"]) // segment_size == to_numpy(segment["stretch"])
        )
        return pa.Table.from_batches(
            _search_segment(segment, query_indices, rank, k, reach)
        )

    keyed_users = users.select(F.col("user_id").cast("long"), "features").mapInArrow(
        add_z_order_keys,
        "user_id BIGINT, features ARRAY<DOUBLE>, position BINARY, ordering BIGINT",
    )
    order_by = ["ordering", "position", F.xxhash64("user_id", "ordering"), "user_id"]
    min_segment_sql = f"greatest(number - {reach}, 0) DIV {segment_size}"
    max_segment_sql = f"(number + {reach}) DIV {segment_size}"
    n_tasks = min(
        shuffle_partitions(users.sparkSession), len(orderings) * (last_segment + 1)
    )
    return (
        with_global_row_number(keyed_users, order_by, "number")
        .selectExpr(
            "ordering", "user_id", "features", f"number % {max(1, n_users)} AS number"
        )
        .withColumn(
            "stretch",
            F.explode(
                F.expr(
                    f"sequence({min_segment_sql}, least({max_segment_sql}, {last_segment}))"
                )
            ),
        )
        .repartition(n_tasks, "ordering", "stretch")
        .groupBy("ordering", "stretch")
        .applyInArrow(
            find_segment_neighbours,
            "user_id BIGINT, neighbor_id BIGINT, similarity DOUBLE",
        )
    )


def _search_segment(
    segment: pa.Table, query_indices: np.ndarray, rank: int, k: int, reach: int
) -> Iterator[pa.RecordBatch]:
    ids = to_numpy(segment["user_id"])
    vectors = to_matrix(segment["features"], rank)
    # Keep at most k + 1 copies of each vector: enough for k neighbours after excluding a self-match.
    eligible = np.flatnonzero(count_prior_duplicates(vectors) <= k)
    for batch_indices in np.split(
        query_indices, range(USERS_PER_BATCH, len(query_indices), USERS_PER_BATCH)
    ):
        start, stop = np.searchsorted(
            eligible, [batch_indices[0], batch_indices[-1] + 1]
        )
        candidates = eligible[max(0, start - reach) : stop + reach]
        candidates = candidates[np.argsort(ids[candidates])]
        query, _, target, score = top_k_dot_products(
            vectors[batch_indices],
            vectors[candidates],
            batch_indices[:, None] == candidates,
            k,
            TIE_DECIMALS,
        )
        yield pa.record_batch(
            {
                "user_id": ids[batch_indices[query]],
                "neighbor_id": ids[candidates[target]],
                "similarity": score,
            }
        )


def _z_order_keys(unit_vectors: np.ndarray, ordering: int) -> pa.Array:
    """Compute Z-order keys by interleaving the bits of randomly rotated and shifted coordinates."""
    n_rows, rank = unit_vectors.shape
    rng = np.random.default_rng([SEED, ordering])
    rotation, _ = np.linalg.qr(rng.normal(size=(rank, rank)))
    coordinates = (
        (unit_vectors @ rotation + rng.uniform(1.01, 2.99, rank)) * 2**14
    ).astype(">u2")
    bits = np.unpackbits(coordinates.view(np.uint8), axis=1).reshape(n_rows, rank, 16)
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(n_rows, rank * 16), axis=1)
    return pa.Array.from_buffers(
        pa.binary(2 * rank), n_rows, [None, pa.py_buffer(keys)]
    ).cast(pa.binary())
