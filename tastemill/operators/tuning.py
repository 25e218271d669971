"""Hyperparameter tuning and evaluation on held-out ratings.

RMSE is computed over the held-out ratings whose user and item both appear in the training set. It is
reported alongside a baseline that predicts the mean training rating for the same rows.
"""

import datetime as dt
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.ratings import (
    DEFAULT_SPLIT,
    SplitRule,
    fold_index,
    in_split,
    rmse,
    split_name,
)
from tastemill.functions.vectors import dot
from tastemill.model import FactorModel, ModelSet
from tastemill.operators import als
from tastemill.operators.als import AlsParams
from tastemill.operators.frames import create_local_dataframe
from tastemill.operators.joins import prefer_hash_joins, join_dimension
from tastemill.sources.scratch import materialize

# Default hyperparameter values for grid search.
RANKS = (8, 12)
REG_PARAMS = (0.1, 10.0)
MAX_ITERS = (10, 20)

PARAMS_SCHEMA = "model_rank INT, reg_param DOUBLE, max_iter INT"
GRID_SCHEMA = f"grid_index INT, {PARAMS_SCHEMA}, n_scored BIGINT, validation_rmse DOUBLE, baseline_rmse DOUBLE, is_best BOOLEAN"
TRIAL_SCHEMA = "n_train BIGINT, n_held_out BIGINT, n_scored BIGINT, rmse DOUBLE, baseline_rmse DOUBLE"


def build_parameter_grid(
    ranks: Sequence[int] = RANKS,
    reg_params: Sequence[float] = REG_PARAMS,
    max_iters: Sequence[int] = MAX_ITERS,
) -> tuple[AlsParams, ...]:
    """Return all parameter combinations, with ``max_iter`` varying fastest and ``rank`` slowest."""
    return tuple(
        itertools.starmap(AlsParams, itertools.product(ranks, reg_params, max_iters))
    )


DEFAULT_GRID = build_parameter_grid()


def compute_mean_rating(ratings: DataFrame) -> float | None:
    return ratings.agg(F.avg("rating")).first()[0]


def compute_held_out_errors(
    models: ModelSet,
    ratings: DataFrame,
    train_means: Sequence[float | None],
    held_out_filters: Sequence[Column] | None = None,
) -> list[dict]:
    """Compute ``n_scored``, ``rmse`` and ``baseline_rmse`` for each model in a single pass over ``ratings``.

    ``held_out_filters`` has one condition per model to select its evaluation rows. By default, all rows are used.
    """
    columns = ["user_id", "item_id", "rating"]
    if held_out_filters:
        ratings_by_model = ratings.select(
            *columns,
            F.posexplode(F.array(*held_out_filters)).alias("model", "is_held_out"),
        )
        scored = models.score_assigned(
            ratings_by_model.filter("is_held_out").drop("is_held_out")
        )
    else:
        scored = models.score(ratings.select(*columns))
    baseline = F.lit(list(train_means)).cast("array<double>")[F.col("model")]
    errors = scored.groupBy("model").agg(
        F.count("*").alias("n_scored"),
        rmse(F.col("score") - F.col("rating")).alias("rmse"),
        rmse(baseline - F.col("rating")).alias("baseline_rmse"),
    )
    with prefer_hash_joins(ratings.sparkSession):
        errors_by_model = {row["model"]: row.asDict() for row in errors.collect()}
    default_errors = {"n_scored": 0, "rmse": None, "baseline_rmse": None}
    return [
        errors_by_model.get(index, default_errors) for index in range(len(train_means))
    ]


def compute_test_errors(
    model: FactorModel,
    ratings: DataFrame,
    train_mean: float | None,
    split: SplitRule = DEFAULT_SPLIT,
) -> dict:
    """Compute ``n_scored``, ``test_rmse`` and ``baseline_rmse`` for one model on the test split."""
    errors = model.score(ratings.filter(in_split("test", split))).agg(
        F.count("*").alias("n_scored"),
        rmse(F.col("score") - F.col("rating")).alias("test_rmse"),
        rmse(F.col("rating") - F.lit(train_mean)).alias("baseline_rmse"),
    )
    return errors.first().asDict()


def find_best_index(errors: Sequence[dict]) -> int | None:
    """Return the index of the first model with the lowest ``rmse``, or None if no model has a valid one."""
    rmse_values = [error["rmse"] for error in errors]
    valid_values = [
        value for value in rmse_values if value is not None and not math.isnan(value)
    ]
    return rmse_values.index(min(valid_values)) if valid_values else None


def build_grid_report(
    spark: SparkSession, grid: Sequence[AlsParams], errors: Sequence[dict]
) -> DataFrame:
    """Return one row per parameter combination with its validation error, flagging the lowest as ``is_best``."""
    best_index = find_best_index(errors)
    rows = [
        {
            **params.as_row(),
            **error,
            "grid_index": index,
            "validation_rmse": error["rmse"],
            "is_best": index == best_index,
        }
        for index, (params, error) in enumerate(zip(grid, errors))
    ]
    return create_local_dataframe(spark, rows, GRID_SCHEMA)


def compute_validation_errors(
    ratings: DataFrame,
    grid: Sequence[AlsParams] = DEFAULT_GRID,
    split: SplitRule = DEFAULT_SPLIT,
) -> list[dict]:
    """Fit a model per parameter combination on the train split and evaluate it on the validation split."""
    train = ratings.filter(in_split("train", split))
    models = als.train_many(train, grid)
    return compute_held_out_errors(
        models,
        ratings.filter(in_split("validation", split)),
        [compute_mean_rating(train)] * len(grid),
    )


def grid_search(
    ratings: DataFrame,
    grid: Sequence[AlsParams] = DEFAULT_GRID,
    split: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit and validate every parameter combination in ``grid`` and return the report."""
    return build_grid_report(
        ratings.sparkSession, grid, compute_validation_errors(ratings, grid, split)
    )


def cross_validate(
    ratings: DataFrame, params: AlsParams = AlsParams(), n_folds: int = 5
) -> DataFrame:
    """Return one row per ``fold`` with the held-out error of a model trained on the other folds."""
    if not 2 <= n_folds <= 10:
        raise ValueError("the last digit of a timestamp gives from 2 to 10 folds")
    held_out_filters = [fold_index(n_folds) == index for index in range(n_folds)]
    trials = _run_trials(
        ratings,
        params,
        [~condition for condition in held_out_filters],
        held_out_filters,
    )
    rows = [{"fold": index, **trial} for index, trial in enumerate(trials)]
    return create_local_dataframe(
        ratings.sparkSession, rows, f"fold INT, {TRIAL_SCHEMA}"
    )


def backtest(
    ratings: DataFrame, year: int, params: AlsParams = AlsParams()
) -> DataFrame:
    """Return one row per UTC quarter of ``year`` with the held-out error of a model trained on all earlier ratings."""
    boundary_dates = [
        dt.date(year + month // 12, month % 12 + 1, 1) for month in range(0, 13, 3)
    ]
    quarters = list(
        itertools.pairwise(
            (day - dt.date(1970, 1, 1)).days * 86_400 for day in boundary_dates
        )
    )
    ts = F.col("ts")
    trials = _run_trials(
        ratings.filter(ts >= 1),
        params,
        [ts < start for start, _ in quarters],
        [(ts >= start) & (ts < end) for start, end in quarters],
    )
    rows = [
        {"quarter_start": day, **trial} for day, trial in zip(boundary_dates, trials)
    ]
    return create_local_dataframe(
        ratings.sparkSession, rows, f"quarter_start DATE, {TRIAL_SCHEMA}"
    )


def compute_convergence_curve(
    ratings: DataFrame, params: AlsParams = AlsParams(max_iter=20)
) -> DataFrame:
    """Compute the per-rating training objective and the train and validation RMSE after each iteration of one fit."""
    train = ratings.filter(in_split("train"))
    iteration_params = [
        AlsParams(params.rank, params.reg_param, iteration + 1)
        for iteration in range(params.max_iter)
    ]
    models = als.train_many(train, iteration_params)

    is_train = F.col("split") == "train"
    error = F.col("score") - F.col("rating")
    eval_ratings = ratings.filter(~in_split("test")).select(
        "user_id", "item_id", "rating", split_name().alias("split")
    )
    errors = (
        models.score(eval_ratings)
        .groupBy("model")
        .agg(
            F.count_if(is_train).alias("n_train"),
            rmse(F.when(is_train, error)).alias("train_rmse"),
            F.count_if(~is_train).alias("n_scored"),
            rmse(F.when(~is_train, error)).alias("validation_rmse"),
            rmse(
                F.when(~is_train, F.col("rating") - F.lit(compute_mean_rating(train)))
            ).alias("baseline_rmse"),
        )
    )
    user_vectors, item_vectors = (
        factors.select("n_ratings", F.posexplode("vectors").alias("model", "vector"))
        for factors in (models.users, models.items)
    )
    penalty = params.reg_param * F.sum(
        F.col("n_ratings") * dot("vector", "vector", params.rank)
    )
    penalties = (
        user_vectors.unionByName(item_vectors)
        .groupBy("model")
        .agg(penalty.alias("penalty"))
    )
    iterations = create_local_dataframe(
        ratings.sparkSession,
        [{"model": index} for index in range(len(iteration_params))],
        "model INT",
    )
    return iterations.join(errors.join(penalties, "model"), "model", "left").select(
        (F.col("model") + 1).alias("iteration"),
        F.zeroifnull("n_train").alias("n_train"),
        (F.col("train_rmse") ** 2 + F.col("penalty") / F.col("n_train")).alias(
            "objective"
        ),
        "train_rmse",
        F.zeroifnull("n_scored").alias("n_scored"),
        "validation_rmse",
        "baseline_rmse",
    )


def compute_learning_curve(
    ratings: DataFrame,
    modulus: int = 100,
    train_cuts: Sequence[int] = (20, 40, 60, 80),
    test_cut: int = 80,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Return one row per ``train_cut``, training on buckets below it and testing on buckets at or above ``test_cut``.

    ``n_covered`` counts the test ratings that each model can score. To keep errors comparable, they are
    all computed on the same ``n_scored`` ratings: those covered by the model with the smallest training set.
    """
    splits = [SplitRule(modulus, (cut, test_cut)) for cut in sorted(set(train_cuts))]
    if not splits:
        raise ValueError("a learning curve needs at least one train cut")
    train_filters = [in_split("train", split) for split in splits]
    train_stats = ratings.agg(
        *(
            F.struct(F.count_if(is_train), F.avg(F.when(is_train, F.col("rating"))))
            for is_train in train_filters
        )
    ).first()
    models = als.train_many(ratings, [params], train_filters)

    test = models.model(0).score(
        ratings.filter(in_split("test", splits[0])), keep_unscored=True
    )
    common_rating = F.when(F.isnotnull("score"), F.col("rating")).alias("rating")
    baseline = F.lit([mean for _, mean in train_stats]).cast("array<double>")[
        F.col("model")
    ]
    errors = (
        models.score(materialize(test.select("user_id", "item_id", common_rating)))
        .groupBy("model")
        .agg(
            F.count("*").alias("n_covered"),
            F.count("rating").alias("n_scored"),
            rmse(F.col("score") - F.col("rating")).alias("rmse"),
            rmse(baseline - F.col("rating")).alias("baseline_rmse"),
        )
    )
    rows = [
        {"model": index, "train_cut": split.cuts[0], "n_train": train_stats[index][0]}
        for index, split in enumerate(splits)
    ]
    train_sizes = create_local_dataframe(
        ratings.sparkSession, rows, "model INT, train_cut INT, n_train BIGINT"
    )
    return (
        train_sizes.join(errors, "model", "left")
        .fillna(0, ["n_covered", "n_scored"])
        .drop("model")
    )


def run_account_ablation(
    ratings: DataFrame, accounts: DataFrame, params: AlsParams = AlsParams()
) -> DataFrame:
    """Return one row comparing other users' test error when training with and without the distinct ``accounts``.

    Both models share their initialization and their passes over the data. ``n_lost`` counts the test ratings
    that only the model trained with the accounts can score; errors are computed on the ratings both can score.
    """
    accounts = materialize(accounts.select("user_id", F.lit(True).alias("left_out")))
    flagged_ratings = join_dimension(ratings, accounts, "user_id", "left")
    train = flagged_ratings.filter(in_split("train"))
    is_retained = F.isnull("left_out")
    n_dropped, train_mean = train.agg(
        F.count("left_out"), F.avg(F.when(is_retained, F.col("rating")))
    ).first()
    models = als.train_many(train, [params], [F.lit(True), is_retained])

    test = flagged_ratings.filter(in_split("test") & is_retained).select(
        "user_id", "item_id", "rating"
    )
    scored = materialize(
        models.model(0).score(test).withColumnRenamed("score", "score_with")
    )
    common_rating = F.when(F.isnotnull("score"), F.col("rating"))
    rmse_with = rmse(F.col("score_with") - common_rating)
    rmse_without = rmse(F.col("score") - common_rating)
    return (
        models.model(1)
        .score(scored, keep_unscored=True)
        .agg(
            F.lit(accounts.count()).cast("long").alias("n_accounts"),
            F.lit(n_dropped).cast("long").alias("n_dropped"),
            F.count("score").alias("n_scored"),
            F.count_if(F.isnull("score")).alias("n_lost"),
            rmse_with.alias("rmse_with"),
            rmse_without.alias("rmse_without"),
            rmse(common_rating - F.lit(train_mean)).alias("baseline_rmse"),
            (rmse_with - rmse_without).alias("rmse_gain"),
        )
    )


def _run_trials(
    ratings: DataFrame,
    params: AlsParams,
    train_filters: Sequence[Column],
    held_out_filters: Sequence[Column],
) -> list[dict]:
    """Fit one model per train filter and evaluate it on the rows matching the corresponding held-out filter."""
    trial_stats = ratings.agg(
        *(
            F.struct(
                F.count_if(is_train).alias("n_train"),
                F.count_if(is_held_out).alias("n_held_out"),
                F.avg(F.when(is_train, F.col("rating"))).alias("mean"),
            )
            for is_train, is_held_out in zip(train_filters, held_out_filters)
        )
    ).first()
    models = als.train_many(ratings, [params], train_filters)
    errors = compute_held_out_errors(
        models, ratings, [stats["mean"] for stats in trial_stats], held_out_filters
    )
    return [{**stats.asDict(), **error} for stats, error in zip(trial_stats, errors)]
