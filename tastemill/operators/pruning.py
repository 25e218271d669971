"""Drop users and items with too few ratings to fit a vector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import join_summary
from tastemill.operators.ratings import count_ratings_by_side
from tastemill.sources.scratch import materialize, release

MIN_INTERACTIONS = 10


def compute_k_core(
    ratings: DataFrame,
    min_items: int = MIN_INTERACTIONS,
    min_users: int = MIN_INTERACTIONS,
) -> DataFrame:
    """Return the largest subset with at least ``min_items`` distinct items per user and ``min_users`` users per item.

    Dropping a user can push an item below its threshold, and vice versa, so pruning repeats
    until all remaining users and items qualify. The ratings are shuffled once, to deduplicate pairs.
    Each iteration only scans the remaining pairs and counts them with a partial aggregate.
    """
    pairs = materialize(ratings.select("user_id", "item_id").distinct())
    is_below_min = F.col("n_ratings") < F.when(
        F.col("side") == "user", min_items
    ).otherwise(min_users)
    while (
        not (counts := materialize(count_ratings_by_side(pairs)))
        .filter(is_below_min)
        .isEmpty()
    ):
        prev_pairs = pairs
        pairs = materialize(
            _join_on_user_and_item(pairs, counts.filter(is_below_min), "left_anti")
        )
        release(prev_pairs)
        release(counts)
    return _join_on_user_and_item(ratings, counts, "left_semi").select(*ratings.columns)


def _join_on_user_and_item(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    for side in ("user", "item"):
        side_ids = ids.filter(F.col("side") == side).select(
            F.col("id").alias(f"{side}_id")
        )
        df = join_summary(df, side_ids, f"{side}_id", how)
    return df
