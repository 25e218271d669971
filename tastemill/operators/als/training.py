"""ALS training entry points and the shared training loop."""

import itertools
from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill import settings
from tastemill.functions.least_squares import n_moments
from tastemill.functions.vectors import seeded_vector
from tastemill.model import FactorModel, ModelSet, vector_length
from tastemill.operators.als.broadcast_sweeps import BroadcastSweeps
from tastemill.operators.als.params import SEED, SUBSET_PREFIX, AlsParams, Track
from tastemill.operators.als.shuffle_sweeps import ShuffleSweeps
from tastemill.operators.frames import fetch_if_at_most
from tastemill.operators.joins import find_hot_keys, join_dimension, filter_by_keys

Sweeps = BroadcastSweeps | ShuffleSweeps

# Approximate number of training passes over each cell. A user causes skew with far fewer rows than in a join.
PASSES_PER_CELL = 40


def train(
    ratings: DataFrame, params: AlsParams = AlsParams(), seed: int = SEED
) -> FactorModel:
    """Fit one model to explicit ratings, producing factors for exactly the users and items in ``ratings``.

    Ratings are not deduplicated. Each iteration solves the item factors, then the user factors.
    """
    return train_many(ratings, [params], seed=seed).model(0)


def train_many(
    ratings: DataFrame,
    grid: Sequence[AlsParams],
    subsets: Sequence[Column] | None = None,
    seed: int = SEED,
) -> ModelSet:
    """Fit every parameter set in ``grid`` to every subset of the ratings, sharing passes over the data.

    Each subset is a filter predicate on the ratings. Models are ordered by subset, then by grid position.
    """
    subsets = subsets or [F.lit(True)]
    schedule = [
        _track_and_max_iter(params, subset)
        for subset in range(len(subsets))
        for params in grid
    ]
    return _fit(
        _explicit_cells(ratings, subsets),
        _initialize_item_factors(ratings, grid, seed),
        schedule,
    )


def train_in_waves(
    ratings: DataFrame, grid: Sequence[AlsParams], seed: int = SEED
) -> Iterator[tuple[list[AlsParams], ModelSet]]:
    """Train like ``train_many``, but yield parameter sets and their models as soon as they reach ``max_iter``."""
    schedule = [_track_and_max_iter(params) for params in grid]
    with closing(
        _create_sweeps(
            _explicit_cells(ratings, [F.lit(True)]),
            _initialize_item_factors(ratings, grid, seed),
            schedule,
        )
    ) as sweeps:
        for iteration, item_factors in _iterate(sweeps, schedule):
            if completed := [params for params in grid if params.max_iter == iteration]:
                yield completed, _models(
                    sweeps,
                    [
                        (track, item_factors[track])
                        for track, _ in map(_track_and_max_iter, completed)
                    ],
                )


def train_implicit(
    interactions: DataFrame,
    params: AlsParams = AlsParams(),
    confidence: float = 2.0,
    seed: int = SEED,
) -> FactorModel:
    """Fit an implicit-feedback model to the distinct (user_id, item_id) pairs (Hu, Koren and Volinsky, 2008).

    Observed pairs have preference 1 and the given confidence; all others have preference 0 and confidence 1.
    """
    if confidence <= 1:
        raise ValueError("the confidence of an observed pair must exceed 1")
    # Dividing the normal equations by alpha is equivalent to one rating per pair plus a
    # background of zeros, so the count still equals the number of observed pairs.
    alpha = confidence - 1
    pairs = interactions.groupBy("user_id", "item_id").agg(
        F.count("*").alias("n_ratings")
    )
    weights = {
        "count": F.lit(1.0),
        "total": F.lit(confidence / alpha),
        f"{SUBSET_PREFIX}0": F.lit(True),
    }
    cells = pairs.withColumns(weights)
    schedule_entry = (Track(params.rank, params.reg_param / alpha, 0), params.max_iter)
    return _fit(
        cells,
        _initialize_item_factors(interactions, [params], seed),
        [schedule_entry],
        background=1 / alpha,
    ).model(0)


def continue_training(
    ratings: DataFrame,
    item_factors: DataFrame,
    reg_param: float = 0.1,
    max_iter: int = 10,
) -> FactorModel:
    """Warm-start training from existing item factors, keeping the latent space close to the previous model's.

    Only ratings of those items are used. Each iteration solves the user factors, then the item factors.
    """
    track, _ = schedule_entry = _track_and_max_iter(
        AlsParams(vector_length(item_factors) or 1, reg_param, max_iter)
    )
    known_item_ratings = filter_by_keys(ratings, item_factors, "item_id")
    initial_factors = _count_ratings_by_item(known_item_ratings).join(
        item_factors.select("item_id", "features"), "item_id"
    )
    with closing(
        _create_sweeps(
            _explicit_cells(known_item_ratings, [F.lit(True)]),
            initial_factors,
            [schedule_entry],
        )
    ) as sweeps:
        previous_factors, final_factors = (
            factors[track]
            for _, factors in itertools.islice(
                _iterate(sweeps, [schedule_entry]), max_iter - 1, None
            )
        )
        return ModelSet(
            sweeps.users([(track, previous_factors)]),
            sweeps.items([(track, final_factors)]),
            [track.rank],
        ).model(0)


def _fit(
    cells: DataFrame,
    initial_factors: DataFrame,
    schedule: list[tuple[Track, int]],
    background: float = 0.0,
) -> ModelSet:
    with closing(
        _create_sweeps(cells, initial_factors, schedule, background)
    ) as sweeps:
        snapshots = {}
        for iteration, item_factors in _iterate(sweeps, schedule):
            snapshots |= {
                (track, max_iter): item_factors[track]
                for track, max_iter in schedule
                if max_iter == iteration
            }
        return _models(
            sweeps,
            [(track, snapshots[track, max_iter]) for track, max_iter in schedule],
        )


def _models(sweeps: Sweeps, states: list) -> ModelSet:
    """Build models from the given item factors, solving for the corresponding user factors."""
    ranks = [track.rank for track, _ in states]
    return ModelSet(
        sweeps.users(states),
        sweeps.items(states),
        ranks,
        isinstance(sweeps, BroadcastSweeps),
    )


def _iterate(
    sweeps: Sweeps, schedule: list[tuple[Track, int]]
) -> Iterator[tuple[int, dict]]:
    """Yield the iteration number and the item factors of each active track, starting at iteration 0.

    Factors are discarded unless they belong to a scheduled ``max_iter`` or the iteration before it.
    """
    item_factors = {track: sweeps.start(track) for track, _ in schedule}
    for iteration in itertools.count():
        yield iteration, item_factors
        active = {
            track: item_factors[track]
            for track, max_iter in schedule
            if max_iter > iteration
        }
        if not active:
            return
        item_factors = dict(zip(active, sweeps.advance(list(active.items()))))
        for track, previous_factors in active.items():
            if (track, iteration) not in schedule and (
                track,
                iteration + 1,
            ) not in schedule:
                sweeps.discard(previous_factors)


def _create_sweeps(
    cells: DataFrame,
    initial_factors: DataFrame,
    schedule: list[tuple[Track, int]],
    background: float = 0.0,
) -> Sweeps:
    spark = cells.sparkSession
    max_items = min(
        settings.MAX_BROADCAST_VALUES.get(spark)
        // sum(track.rank for track, _ in schedule),
        settings.MAX_TASK_MOMENTS.get(spark)
        // sum(n_moments(track.rank) for track in dict(schedule)),
    )
    local_factors = fetch_if_at_most(initial_factors, max_items)
    return (
        ShuffleSweeps(cells, initial_factors, background)
        if local_factors is None
        else BroadcastSweeps(cells, local_factors, background)
    )


def _track_and_max_iter(params: AlsParams, subset: int = 0) -> tuple[Track, int]:
    return Track(params.rank, params.reg_param, subset), params.max_iter


def _explicit_cells(ratings: DataFrame, subsets: Sequence[Column]) -> DataFrame:
    """Build training cells: the ``count`` and ``total`` of ratings with the same user, item and subset flags.

    Only hot users' repeat ratings are pre-aggregated. For other users the shuffle would cost more than it saves.
    """
    flags = {
        f"{SUBSET_PREFIX}{index}": subset.eqNullSafe(True)
        for index, subset in enumerate(subsets)
    }
    total = F.col("rating").cast("double").alias("total")
    flagged_ratings = ratings.withColumns(flags).select(
        "user_id", "item_id", *flags, total
    )
    hot_users = find_hot_keys(flagged_ratings, "user_id", PASSES_PER_CELL)
    regular_ratings, hot_ratings = (
        join_dimension(flagged_ratings, hot_users, "user_id", how, hot=hot_users)
        for how in ("left_anti", "left_semi")
    )
    pairs = hot_ratings.groupBy("user_id", "item_id", *flags)
    aggregated = pairs.agg(
        F.sum("total").alias("total"), F.count("*").alias("n_ratings")
    )
    cells = regular_ratings.withColumn("n_ratings", F.lit(1)).unionByName(aggregated)
    return cells.withColumns(
        {"count": F.col("n_ratings").cast("double"), "total": F.zeroifnull("total")}
    )


def _count_ratings_by_item(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"))


def _initialize_item_factors(
    ratings: DataFrame, grid: Sequence[AlsParams], seed: int
) -> DataFrame:
    max_rank = max(params.rank for params in grid)
    return _count_ratings_by_item(ratings).withColumn(
        "features", seeded_vector("item_id", max_rank, seed)
    )
