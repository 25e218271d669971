"""Rating prediction and ranking metrics for a given model.

All rating rows have equal weight. Rows whose user or item has no vector are counted but not scored.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import SPLITS, in_split, is_liked, rmse, split_name
from tastemill.model import FactorModel
from tastemill.operators.joins import join_dimension, with_size_stats, filter_by_keys
from tastemill.operators.ratings import (
    group_by_side,
    count_ratings_by_side,
    with_rater_counts,
)
from tastemill.operators.recommend import filter_to_catalog, recommend
from tastemill.sources.scratch import materialize


def prediction_error() -> Column:
    return F.col("score") - F.col("rating")


def aggregate_to_rows(
    df: DataFrame, aggregates: Sequence[Sequence[Column]]
) -> DataFrame:
    """Compute one output row per list of aggregates in a single pass, even if the input is empty."""
    return df.agg(
        F.array(*(F.struct(*row) for row in aggregates)).alias("rows")
    ).select(F.inline("rows"))


def rmse_by_split(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return each split's rating count, scored rating count and RMSE over the scored ratings."""

    def build_metrics(split: str) -> list[Column]:
        split_error = F.when(in_split(split), prediction_error())
        return [
            F.lit(split).alias("split"),
            F.count_if(in_split(split)).alias("n_ratings"),
            F.count(split_error).alias("n_scored"),
            rmse(split_error).alias("rmse"),
        ]

    return aggregate_to_rows(
        model.score(ratings, keep_unscored=True),
        [build_metrics(split) for split in SPLITS],
    )


def rmse_with_interval(
    model: FactorModel, ratings: DataFrame, z_score: float = 1.96
) -> DataFrame:
    """Return the RMSE, its standard error and a confidence interval for each split with a scored rating.

    A user's errors are not independent, so users are the sampling units: the variance is that
    of a ratio of per-user sums, propagated through the square root by the delta method. The
    standard error is null if there is only one user or the RMSE is zero.
    """
    per_user = materialize(
        model.score(ratings)
        .groupBy(split_name().alias("split"), "user_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(prediction_error() * prediction_error()).alias("squares"),
        )
    )
    mse_by_split = per_user.groupBy("split").agg(
        (F.sum("squares") / F.sum("n")).alias("mse")
    )
    mse_std_error = F.sqrt(
        F.count("*") * F.var_samp(F.col("squares") - F.col("mse") * F.col("n"))
    ) / F.sum("n")
    metrics = (
        join_dimension(per_user, with_size_stats(mse_by_split), "split")
        .groupBy("split")
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n").alias("n_scored"),
            F.sqrt(F.max("mse")).alias("rmse"),
            F.try_divide(mse_std_error, 2 * F.sqrt(F.max("mse"))).alias(
                "standard_error"
            ),
        )
    )
    margin = z_score * F.col("standard_error")
    return metrics.withColumns(
        {"rmse_low": F.col("rmse") - margin, "rmse_high": F.col("rmse") + margin}
    )


def error_quantiles(
    model: FactorModel,
    ratings: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate the percentiles of each split's absolute errors, with relative rank error at most 1 / ``accuracy``."""
    quantiles = F.percentile_approx(
        F.abs(prediction_error()), [pct / 100 for pct in percentiles], accuracy
    )
    by_split = model.score(ratings).groupBy(split_name().alias("split"))
    return (
        by_split.agg(F.count("*").alias("n_scored"), quantiles.alias("abs_error"))
        .select(
            "split",
            "n_scored",
            F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "abs_error")),
        )
        .select("split", "pct", "n_scored", "abs_error")
    )


def compare_to_mean_baselines(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compare the model's errors to those of the global, user and item train means on the same test ratings."""
    train = ratings.filter(in_split("train"))
    test = ratings.filter(in_split("test")).select("user_id", "item_id", "rating")
    scored = model.score(test).withColumn(
        "global_mean", train.agg(F.avg("rating")).scalar()
    )
    for key, name in (("user_id", "user_mean"), ("item_id", "item_mean")):
        means = with_size_stats(train.groupBy(key).agg(F.avg("rating").alias(name)))
        scored = join_dimension(scored, means, key, "left", profile=test).withColumn(
            name, F.coalesce(name, "global_mean")
        )

    def build_metrics(predictor: str) -> list[Column]:
        error = F.col("score" if predictor == "model" else predictor) - F.col("rating")
        return [
            F.lit(predictor).alias("predictor"),
            F.count("*").alias("n_scored"),
            rmse(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        ]

    return aggregate_to_rows(
        scored,
        [
            build_metrics(name)
            for name in ("model", "global_mean", "user_mean", "item_mean")
        ],
    )


def errors_by_segment(
    model: FactorModel, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute test errors by genres string and by power-of-two buckets of user and item train rating counts.

    Errors are pre-aggregated per user and per item, so only those sums are joined to their segments.
    """
    error_sums = group_by_side(model.score(ratings.filter(in_split("test")))).agg(
        F.count("*").alias("n"),
        F.sum(prediction_error()).alias("errors"),
        F.sum(prediction_error() * prediction_error()).alias("squares"),
    )
    genres = catalog.select(
        F.lit("item").alias("side"), F.col("item_id").alias("id"), "genres"
    )
    count_bucket = F.expr(
        "string(coalesce(shiftleft(1L, length(bin(n_ratings)) - 1), 0))"
    )
    is_user = F.col("side") == "user"
    bucket_cols = {
        "user_activity": F.when(is_user, count_bucket),
        "item_popularity": F.when(~is_user, count_bucket),
    }
    return (
        error_sums.join(
            count_ratings_by_side(ratings.filter(in_split("train"))),
            ["side", "id"],
            "left",
        )
        .join(genres, ["side", "id"], "left")
        .withColumns(bucket_cols)
        .unpivot(
            ["n", "errors", "squares"], ["genres", *bucket_cols], "dimension", "segment"
        )
        .filter(F.isnotnull("segment"))
        .groupBy("dimension", "segment")
        .agg(
            F.sum("n").alias("n_scored"),
            F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"),
            (F.sum("errors") / F.sum("n")).alias("mean_error"),
        )
    )


def calibration(
    model: FactorModel, ratings: DataFrame, bins_per_star: int = 2
) -> DataFrame:
    """Summarize actual ratings per bin of predicted rating, including bins outside the rating scale."""
    return (
        model.score(ratings)
        .groupBy(F.floor(F.col("score") * bins_per_star).alias("score_bin"))
        .agg(
            F.count("*").alias("n_scored"),
            F.avg("score").alias("mean_score"),
            F.avg("rating").alias("mean_rating"),
            F.avg(is_liked().cast("double")).alias("liked_share"),
        )
    )


def ranking_quality(
    model: FactorModel,
    ratings: DataFrame,
    catalog: DataFrame,
    cutoffs: Sequence[int] = (20, 50),
) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG at each cutoff, against items liked in the test split."""
    candidates = filter_by_keys(
        ratings, filter_to_catalog(model.items, catalog), "item_id"
    )
    relevant = materialize(
        candidates.groupBy("user_id", "item_id")
        .agg(
            (F.bool_and(in_split("test")) & F.bool_or(is_liked())).alias("is_relevant")
        )
        .filter("is_relevant")
        .select("user_id", "item_id")
    )
    relevant_counts = relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))
    eval_users = relevant_counts.join(model.users, "user_id", "left_semi")
    recs = recommend(
        model, ratings.filter(~in_split("test")), catalog, eval_users, max(cutoffs)
    )
    hits = recs.join(relevant, ["user_id", "item_id"], "left_semi")
    hit_ranks = hits.groupBy("user_id").agg(
        F.sort_array(F.collect_list("rec_rank")).alias("ranks")
    )

    def build_metrics(k: int) -> list[Column]:
        ranks = F.filter(F.coalesce("ranks", F.array()), lambda rank: rank <= k)
        dcg = F.aggregate(
            ranks, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1)
        )
        ideal_dcgs = F.lit(
            list(
                itertools.accumulate(
                    1 / math.log2(rank + 1) for rank in range(1, k + 1)
                )
            )
        )
        ideal_dcg = F.element_at(
            ideal_dcgs, F.least("n_relevant", F.lit(k)).cast("int")
        )
        return [
            F.lit(k).alias("k"),
            F.count("*").alias("n_users"),
            F.avg(F.size(ranks) / k).alias("precision_at_k"),
            F.avg(F.size(ranks) / F.col("n_relevant")).alias("recall_at_k"),
            F.avg((F.size(ranks) > 0).cast("double")).alias("hit_rate"),
            F.avg(dcg / ideal_dcg).alias("ndcg_at_k"),
        ]

    return aggregate_to_rows(
        eval_users.join(hit_ranks, "user_id", "left"),
        [build_metrics(k) for k in cutoffs],
    )


def item_exposure(recs: DataFrame, ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return recommendation counts, mean rank and rater count for every catalog item."""
    exposure = recs.groupBy("item_id").agg(
        F.count("*").alias("n_lists"),
        F.count_if(F.col("rec_rank") == 1).alias("n_first"),
        F.avg("rec_rank").alias("mean_rank"),
    )
    items = (
        catalog.select("item_id")
        .join(exposure, "item_id", "left")
        .fillna({"n_lists": 0, "n_first": 0})
    )
    return with_rater_counts(items, ratings)


def list_churn(old_recs: DataFrame, new_recs: DataFrame) -> DataFrame:
    """For each user in both inputs, count retained, added and removed items and flag an unchanged top item."""
    old, new = (
        recs.select("user_id", "item_id", F.col("rec_rank").alias(name))
        for name, recs in (("old", old_recs), ("new", new_recs))
    )
    return (
        old.unionByName(new, allowMissingColumns=True)
        .repartition("user_id")
        .groupBy("user_id", "item_id")
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
        .groupBy("user_id")
        .agg(
            F.count(F.col("old") + F.col("new")).alias("n_kept"),
            F.count_if(F.isnull("old")).alias("n_entered"),
            F.count_if(F.isnull("new")).alias("n_left"),
            (F.count_if((F.col("old") == 1) & (F.col("new") == 1)) > 0).alias(
                "same_first"
            ),
        )
        .filter("n_kept + n_entered > 0 AND n_kept + n_left > 0")
    )


def flag_hits(recs: DataFrame, later_ratings: DataFrame) -> DataFrame:
    """Add ``is_hit``: whether the user rated the recommended item in ``later_ratings``."""
    rated_pairs = later_ratings.select(
        "user_id", "item_id", F.lit(True).alias("is_hit")
    ).distinct()
    flagged = recs.join(rated_pairs, ["user_id", "item_id"], "left")
    return flagged.select(*recs.columns, F.isnotnull("is_hit").alias("is_hit"))
