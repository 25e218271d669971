"""Window operations that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.joins import join_summary
from tastemill.sources.scratch import materialize


def top_k_per_group(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based rank in ``rank_column``.

    Spark plans this as a group limit: each task keeps ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group_column).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a zero-based global row number as ``output_column``, sorted by ``order_by``, which must have no ties.

    Each range partition is numbered in its own task. Only the partition sizes, one row each, go to a single task.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min(output_column).alias("first")
    )
    offset = (
        F.sum("size").over(Window.orderBy("_range")) - F.col("size") - F.col("first")
    )
    with_offsets = join_summary(
        sorted_df, partition_stats.select("_range", offset.alias("_shift")), "_range"
    )
    return with_offsets.withColumn(
        output_column, F.col(output_column) + F.col("_shift")
    ).drop("_range", "_shift")


def with_running_totals(
    df: DataFrame,
    group_columns: Sequence[str],
    order_column: str,
    bucket: Column,
    totals: dict[str, str],
) -> DataFrame:
    """Add a per-group cumulative sum through the row's ``order_column`` value for each ``name: column`` in ``totals``.

    ``order_column`` must be non-null, and ``bucket`` must be a coarser, non-decreasing function of it.
    Each bucket of a group is summed in its own window partition, starting from one offset row that
    holds the totals of all preceding buckets.
    """
    df = df.withColumn("_stretch", bucket)
    preceding_window = (
        Window.partitionBy(*group_columns)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        df.groupBy(*group_columns, "_stretch")
        .agg(*(F.sum(column).alias(column) for column in totals.values()))
        .withColumns(
            {column: F.sum(column).over(preceding_window) for column in totals.values()}
        )
    )
    running_window = Window.partitionBy(*group_columns, "_stretch").orderBy(
        F.asc_nulls_first(order_column)
    )
    return (
        df.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(column).over(running_window)
                for name, column in totals.items()
            }
        )
        .filter(F.col(order_column).isNotNull())
        .drop("_stretch")
    )
