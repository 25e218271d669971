"""User and item biases relative to the global mean rating, used as a baseline for factor models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.model import union_users_and_items
from tastemill.operators.fold_in import OTHER_SIDE
from tastemill.operators.frames import estimate_partition_count
from tastemill.operators.joins import is_small, join_dimension
from tastemill.sources.scratch import materialize


def fit_biases(
    ratings: DataFrame, damping: float = 10.0, max_iter: int = 10
) -> DataFrame:
    """Fit biases by alternating damped means and return (side, id, n_ratings, bias, global_mean).

    Biases start at 0. Each iteration sets an item's bias to the sum of its residuals (rating minus
    global mean and user bias) divided by ``n_ratings + damping``, then updates user biases the same
    way. Repeat ratings are pre-aggregated into one cell per user-item pair.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    pairs = ratings.groupBy("user_id", "item_id")
    cells = materialize(
        pairs.agg(F.count("*").alias("count"), F.sum("rating").alias("total"))
    )
    global_mean = F.lit(cells.agg(F.sum("total") / F.sum("count")).first()[0]).cast(
        "double"
    )
    cells = cells.withColumn(
        "excess", F.col("total") - F.col("count") * global_mean
    ).drop("total")

    items = _solve("item_id", cells.withColumn("bias", F.lit(0.0)), damping)
    iterate = _iterate_partitioned_by_user if is_small(items) else _iterate_with_joins
    items = iterate(cells, items, damping, max_iter - 1)
    users = _solve_biases("user_id", cells, items, damping)
    return union_users_and_items(users, items).withColumn("global_mean", global_mean)


def _iterate_partitioned_by_user(
    cells: DataFrame, items: DataFrame, damping: float, n_iterations: int
) -> DataFrame:
    """Update item biases with the cells partitioned by user, so only per-item sums are shuffled.

    Requires a small item table, which bounds the number of cells per user.
    """
    partitioned_cells = (
        cells.repartition(estimate_partition_count(cells), "user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )
    user_window = Window.partitionBy("user_id")
    user_bias = F.sum(_residual()).over(user_window) / (
        F.sum("count").over(user_window) + damping
    )
    try:
        for _ in range(n_iterations):
            with_item_bias = partitioned_cells.join(
                items.drop("n_ratings"), "item_id", "left"
            )
            items = _solve(
                "item_id", with_item_bias.withColumn("bias", user_bias), damping
            )
    finally:
        partitioned_cells.unpersist()
    return items


def _iterate_with_joins(
    cells: DataFrame, items: DataFrame, damping: float, n_iterations: int
) -> DataFrame:
    for _ in range(n_iterations):
        items = _solve_biases(
            "item_id", cells, _solve_biases("user_id", cells, items, damping), damping
        )
    return items


def _solve_biases(
    key: str, cells: DataFrame, fixed_biases: DataFrame, damping: float
) -> DataFrame:
    return _solve(
        key,
        join_dimension(cells, fixed_biases.drop("n_ratings"), OTHER_SIDE[key]),
        damping,
    )


def _solve(key: str, cells: DataFrame, damping: float) -> DataFrame:
    """Compute (``key``, n_ratings, bias) from cells whose ``bias`` column holds the other side's bias."""
    bias = F.sum(_residual()) / (F.sum("count") + damping)
    return materialize(
        cells.groupBy(key).agg(F.sum("count").alias("n_ratings"), bias.alias("bias"))
    )


def _residual() -> Column:
    return F.col("excess") - F.col("count") * F.col("bias")
