"""Clean, split and count a rating history of (user_id, item_id, rating, ts)."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.functions.ratings import (
    DEFAULT_SPLIT,
    SPLITS,
    SplitRule,
    split_bucket,
    in_split,
    is_finite,
    is_valid,
    split_name,
)
from tastemill.operators.joins import is_small, filter_by_keys
from tastemill.operators.windows import with_running_totals


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Drop ratings with a null field or a non-finite value. Duplicates and out-of-range values are kept."""
    return ratings.filter(is_valid())


def split_ratings(ratings: DataFrame, split: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Add ``bucket`` and ``split``. Both depend only on ``ts``, so a row's split assignment is stable."""
    return ratings.withColumns(
        {"bucket": split_bucket(split), "split": split_name(split)}
    )


def filter_rating_events(events: DataFrame) -> DataFrame:
    """Return the feed events that set a rating, excluding retractions."""
    return events.filter(is_finite("rating"))


def group_by_side(ratings: DataFrame) -> GroupedData:
    """Group by (side, id) in a single scan, with each row included once for its user and once for its item."""
    stack_expr = (
        "stack(2, 'user', bigint(user_id), 'item', bigint(item_id)) AS (side, id)"
    )
    return ratings.selectExpr(stack_expr, "*").groupBy("side", "id")


def count_ratings_by_side(ratings: DataFrame) -> DataFrame:
    """Return (side, id, n_ratings) for every user and every item."""
    return group_by_side(ratings).agg(F.count("*").alias("n_ratings"))


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with exact counts of ratings, users and rated items."""
    is_user = F.col("side") == "user"
    return count_ratings_by_side(ratings).agg(
        F.zeroifnull(F.sum(F.when(is_user, F.col("n_ratings")))).alias("n_ratings"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_items"),
    )


def count_splits(ratings: DataFrame, split: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Return one row with the rating count of each split, 0 for an empty split."""
    return ratings.agg(
        *(F.count_if(split_name(split) == name).alias(f"n_{name}") for name in SPLITS)
    )


def compute_training_stats(
    ratings: DataFrame, split: SplitRule = DEFAULT_SPLIT
) -> dict:
    """Compute the rating statistics needed before a training run, in a single pass.

    Includes the counts from ``summarize_ratings`` and ``count_splits``, the train split's mean
    rating, user count and item count, and a checksum of all rows.
    """
    per_id = group_by_side(ratings).agg(
        F.count("*").alias("n_ratings"),
        *(F.count_if(in_split(name, split)).alias(f"n_{name}") for name in SPLITS),
        F.sum(F.when(in_split("train", split), F.col("rating"))).alias("train_total"),
        F.sum(F.shiftright(F.xxhash64("user_id", "item_id", "rating", "ts"), 40)).alias(
            "checksum"
        ),
    )
    is_user = F.col("side") == "user"
    in_train = F.col("n_train") > 0
    count_cols = ["n_ratings", *(f"n_{name}" for name in SPLITS)]
    stats = per_id.agg(
        *(
            F.zeroifnull(F.sum(F.when(is_user, F.col(name)))).alias(name)
            for name in count_cols
        ),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_items"),
        F.count_if(is_user & in_train).alias("n_train_users"),
        F.count_if(~is_user & in_train).alias("n_train_items"),
        F.try_divide(F.sum("train_total"), F.sum("n_train")).alias("train_mean"),
        F.bit_xor(F.xxhash64("side", "id", "checksum", *count_cols)).alias("checksum"),
    )
    return stats.first().asDict()


def get_user_history(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return all ratings by ``users``, across all splits."""
    return filter_by_keys(ratings, users, "user_id")


def get_rated_pairs(ratings: DataFrame, users: DataFrame, *flags: Column) -> DataFrame:
    """Return the distinct (user_id, item_id) of ``users``, with any ``flags`` of their ratings, in a single scan.

    If ``users`` is too large to broadcast, each task first pre-aggregates its ratings into a set per user,
    so even a user with a third of all ratings contributes only distinct items to the single shuffle.
    """
    users = users.select("user_id")
    entry = F.struct("item_id", *flags)
    if is_small(users):
        return (
            ratings.join(users, "user_id", "left_semi")
            .select("user_id", "item_id", *flags)
            .distinct()
        )
    item_sets = ratings.groupBy("user_id").agg(F.collect_set(entry).alias("entries"))
    return item_sets.join(users, "user_id", "left_semi").select(
        "user_id", F.inline("entries")
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating by ``ts`` for each user and item, breaking ties by highest rating."""
    latest = ratings.groupBy("user_id", "item_id").agg(
        F.max(F.struct("ts", "rating")).alias("latest")
    )
    return latest.select("user_id", "item_id", "latest.rating", "latest.ts")


def count_raters(ratings: DataFrame) -> DataFrame:
    """Count the distinct users of each rated item as ``n_raters``."""
    return ratings.groupBy("item_id").agg(F.count_distinct("user_id").alias("n_raters"))


def with_rater_counts(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``n_raters``, possibly 0, to a table with one row per item."""
    return items.join(count_raters(ratings), "item_id", "left").fillna({"n_raters": 0})


def sample_users(ratings: DataFrame, sample_interval: int, seed: int) -> DataFrame:
    """Return a reproducible random sample of exactly one in ``sample_interval`` users, rounded up.

    Users are ordered by a hash of their id and every ``sample_interval``-th user is selected.
    """
    user_hash = F.xxhash64("user_id", F.lit(seed))
    users = (
        ratings.select("user_id")
        .distinct()
        .withColumns({"draw": user_hash, "n": F.lit(1)})
    )
    numbered = with_running_totals(
        users, [], "draw", F.shiftright("draw", 48), {"position": "n"}
    )
    return numbered.filter((F.col("position") - 1) % sample_interval == 0).select(
        "user_id"
    )
