"""Data quality reports for the rating history, and coverage reports for the catalog and model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import (
    INT32_RANGE,
    RATING_SCALE,
    has_plausible_time,
    in_split,
    is_complete,
    is_valid,
)
from tastemill.model import FactorModel, union_users_and_items
from tastemill.operators.evaluation import aggregate_to_rows
from tastemill.operators.joins import (
    compute_grouping_task_count,
    repartition_with_salt,
    join_dimension,
    with_size_stats,
)
from tastemill.operators.windows import with_running_totals
from tastemill.sources.scratch import materialize

# Log2 of the HyperLogLog bucket count: about 0.8% standard error, using at most 8 KiB per sketch.
SKETCH_PRECISION = 14


def quality_report(raw_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a single row of data quality counts for the raw ratings.

    One scan is aggregated by distinct row, by user-item pair and then by item before joining the catalog.
    """
    valid = is_valid()
    checks = {
        "n_rows": F.lit(True),
        "n_null": ~is_complete(),
        "n_non_finite": is_complete() & ~valid,
        "n_valid": valid,
        "n_off_scale": valid & ~F.col("rating").between(*RATING_SCALE),
        "n_bad_ts": valid & ~has_plausible_time(),
        "n_wide_id": valid
        & ~(
            F.col("user_id").between(*INT32_RANGE)
            & F.col("item_id").between(*INT32_RANGE)
        ),
    }
    counts = {
        name: F.when(condition, F.col("count")) for name, condition in checks.items()
    }
    counts["n_copies"] = F.when(valid, F.col("count") - 1)
    by_item = (
        raw_ratings.groupBy("user_id", "item_id", "rating", "ts")
        .count()
        .groupBy("user_id", "item_id")
        .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
        .groupBy("item_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count_if(F.col("n_valid") > 1).alias("n_repeated_pairs"),
        )
        .join(_select_with_flag(catalog, "item_id", "in_catalog"), "item_id", "left")
        .withColumn("n_unknown_item", F.when(F.isnull("in_catalog"), F.col("n_valid")))
    )
    metric_names = [*checks, "n_unknown_item", "n_copies", "n_repeated_pairs"]
    return by_item.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_names)
    )


def coverage_gaps(
    model: FactorModel, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return users and items present in some, but not all, of the ratings, the model and (for items) the catalog."""

    def compute_coverage(key: str, factors: DataFrame) -> DataFrame:
        counts = ratings.groupBy(key).agg(F.count("*").alias("n_ratings"))
        return counts.join(_select_with_flag(factors, key, "has_vector"), key, "full")

    users = compute_coverage("user_id", model.users).withColumn(
        "in_catalog", F.lit(None).cast("boolean")
    )
    items = compute_coverage("item_id", model.items).join(
        _select_with_flag(catalog, "item_id", "in_catalog"), "item_id", "full"
    )
    coverage = union_users_and_items(users, items.fillna({"in_catalog": False})).fillna(
        {"n_ratings": 0, "has_vector": False}
    )
    return coverage.filter(
        (F.col("n_ratings") == 0) | ~F.col("has_vector") | ~F.col("in_catalog")
    )


def item_statistics(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute counts, mean, population standard deviation and exact median for every rated or catalog item."""
    stats = ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_pop("rating").alias("stddev_rating"),
    )
    rated_items = stats.join(_item_medians(ratings), "item_id")
    return (
        catalog.select("item_id", "title")
        .join(rated_items, "item_id", "full")
        .fillna({"n_ratings": 0, "n_users": 0})
    )


def account_influence(ratings: DataFrame) -> DataFrame:
    """Report the users who rate items repeatedly and their resulting weight in training.

    ``rating_share`` is the user's fraction of all ratings. ``n_dominated_items`` counts the items
    for which the user contributed more than half, but not all, of the ratings.
    """
    pair_counts = materialize(ratings.groupBy("user_id", "item_id").count())
    item_totals = with_size_stats(
        pair_counts.groupBy("item_id").agg(F.sum("count").alias("item_total"))
    )
    is_dominant = (2 * F.col("count") > F.col("item_total")) & (
        F.col("count") < F.col("item_total")
    )
    return (
        join_dimension(pair_counts, item_totals, "item_id")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_ratings"),
            F.count("*").alias("n_items"),
            F.max("count").alias("max_repeats"),
            F.count_if(is_dominant).alias("n_dominated_items"),
        )
        .filter("max_repeats > 1")
        .withColumn(
            "rating_share",
            F.col("n_ratings") / pair_counts.agg(F.sum("count")).scalar(),
        )
    )


def find_shared_accounts(
    ratings: DataFrame, min_items: int = 10, min_timestamps: int = 3
) -> DataFrame:
    """Return IDs of users who rated at least ``min_items`` items at ``min_timestamps`` or more distinct times each."""
    events = ratings.select("user_id", "item_id", "ts").filter(F.isnotnull("ts"))
    # Duplicate timestamps of a user-item pair get the same salt, so per-salt distinct counts can be summed.
    salted = repartition_with_salt(
        events,
        "user_id",
        compute_grouping_task_count(events),
        F.xxhash64("item_id", "ts"),
    )
    ts_window = Window.partitionBy("user_id", "share", "item_id").orderBy("ts")
    timestamp_counts = (
        salted.withColumn("nth_time", F.dense_rank().over(ts_window))
        .filter(F.isnotnull("share") | (F.col("nth_time") >= min_timestamps))
        .groupBy("user_id", "share", "item_id")
        .agg(F.max("nth_time").alias("n_times"))
        .groupBy("user_id", "item_id")
        .agg(F.sum("n_times").alias("n_times"))
    )
    repeated_item_counts = (
        timestamp_counts.filter(F.col("n_times") >= min_timestamps)
        .groupBy("user_id")
        .count()
    )
    return repeated_item_counts.filter(F.col("count") >= min_items).select("user_id")


def cold_start(ratings: DataFrame) -> DataFrame:
    """Count the ratings that a model fitted on the train split cannot score, by held-out split and cause."""
    held_out = joined = ratings.filter(~in_split("train"))
    for key in ("user_id", "item_id"):
        untrained = (
            ratings.groupBy(key)
            .agg(F.bool_or(in_split("train")).alias("trained"))
            .filter("NOT trained")
        )
        cold_keys = with_size_stats(
            untrained.select(key, F.col(key).alias(f"cold_{key}"))
        )
        joined = join_dimension(joined, cold_keys, key, "left", profile=held_out)
    counts = joined.groupBy(
        in_split("test").alias("is_test"), "cold_user_id", "cold_item_id"
    ).count()
    is_cold_user = F.isnotnull("cold_user_id")
    is_cold_item = F.isnotnull("cold_item_id")
    categories = {
        "n_scorable": ~is_cold_user & ~is_cold_item,
        "n_user_cold": is_cold_user & ~is_cold_item,
        "n_item_cold": ~is_cold_user & is_cold_item,
        "n_both_cold": is_cold_user & is_cold_item,
    }

    def build_metrics(split: str) -> list[Column]:
        matches_split = F.col("is_test") == (split == "test")
        return [
            F.lit(split).alias("split"),
            *(
                F.zeroifnull(
                    F.sum(F.when(matches_split & condition, F.col("count")))
                ).alias(name)
                for name, condition in categories.items()
            ),
            F.count_distinct(F.when(matches_split, F.col("cold_user_id"))).alias(
                "cold_users"
            ),
            F.count_distinct(F.when(matches_split, F.col("cold_item_id"))).alias(
                "cold_items"
            ),
        ]

    return aggregate_to_rows(
        counts, [build_metrics("validation"), build_metrics("test")]
    )


def monthly_activity(ratings: DataFrame) -> DataFrame:
    """Return the rating count and approximate distinct users, items and cumulative users per UTC month."""
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int"))
    monthly_sketches = (
        ratings.filter(has_plausible_time())
        .groupBy(F.trunc(day, "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
            F.hll_sketch_agg("item_id", SKETCH_PRECISION).alias("items"),
        )
    )
    # An unpartitioned window is safe here: 32-bit epoch seconds span only 817 months.
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "month_start",
        "n_ratings",
        F.hll_sketch_estimate("users").alias("approx_users"),
        F.hll_sketch_estimate("items").alias("approx_items"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(cumulative_window)).alias(
            "approx_users_to_date"
        ),
    )


def _item_medians(ratings: DataFrame) -> DataFrame:
    """Compute exact medians from per-item histograms, so no task has to hold all of an item's ratings."""
    histogram = ratings.groupBy("item_id", "rating").count()
    cumulative = with_running_totals(
        histogram,
        ["item_id"],
        "rating",
        F.rint(F.col("rating") * 1000),
        {"last": "count"},
    )
    item_totals = histogram.groupBy("item_id").agg(F.sum("count").alias("size"))

    def rating_at(position: Column) -> Column:
        return F.min(F.when(F.col("last") >= position, F.col("rating")))

    midpoint = (F.col("size") + 1) / 2
    median = (rating_at(F.floor(midpoint)) + rating_at(F.ceil(midpoint))) / 2
    return (
        join_dimension(cumulative, with_size_stats(item_totals), "item_id")
        .groupBy("item_id")
        .agg(median.alias("median_rating"))
    )


def _select_with_flag(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    return df.select(key, F.lit(True).alias(flag_col))
