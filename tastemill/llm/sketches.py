"""Mergeable quantile sketches stored as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in logarithmic buckets, which bounds the relative error of its quantiles and
limits it to a few thousand rows. Merging sums the bucket counts, so it is exact and order-independent:
it works the same across tasks, groups and previously stored sketches, and reruns are deterministic.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values at or below this threshold are treated as zero.
ZERO_THRESHOLD = 1e-6
ZERO_BUCKET = math.floor(math.log(ZERO_THRESHOLD, BUCKET_GROWTH_FACTOR)) - 1


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch (keys, bucket, count) of the non-negative column ``value_col`` per group, ignoring nulls."""
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, _bucket(F.col(value_col)).alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: dict[str, float]
) -> DataFrame:
    """Return the value count n and one quantile column per ``name: probability`` entry, grouped by ``keys``."""
    return pack_sketches(sketches, keys).select(
        *keys, "n", *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def pack_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate sketches by ``keys`` into one row each, with the value count n and a sorted array of buckets."""
    return (
        merge(sketches, keys)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n"),
            F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets"),
        )
    )


def quantile(probability: float | Column) -> Column:
    """Estimate a quantile from a packed sketch."""
    return _value_at_rank(probability * F.col("n"))


def trim_sketches(
    packed: DataFrame, lower_bound: Column, upper_bound: Column
) -> DataFrame:
    """Filter packed sketches to the buckets covering ``lower_bound`` through ``upper_bound`` and recompute n."""
    buckets_in_range = F.filter(
        "buckets",
        lambda entry: entry["bucket"].between(
            _bucket(lower_bound), _bucket(upper_bound)
        ),
    )
    n = F.aggregate(
        "buckets", F.lit(0).cast("long"), lambda acc, entry: acc + entry["count"]
    )
    return packed.withColumn("buckets", buckets_in_range).withColumn("n", n)


def _bucket(value: Column) -> Column:
    return F.when(
        value > ZERO_THRESHOLD, F.ceil(F.log(BUCKET_GROWTH_FACTOR, value))
    ).otherwise(ZERO_BUCKET)


def _value_at_rank(rank: Column) -> Column:
    """Return the midpoint of the first of the sorted ``buckets`` whose cumulative count reaches ``rank``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        updated = entry.withField("count", acc["count"] + entry["count"])
        return F.when(acc["count"] < F.greatest(rank, F.lit(1)), updated).otherwise(acc)

    def to_midpoint(acc: Column) -> Column:
        upper_bound = F.pow(F.lit(BUCKET_GROWTH_FACTOR), acc["bucket"])
        return F.when(
            acc["bucket"] > ZERO_BUCKET, upper_bound * 2 / (BUCKET_GROWTH_FACTOR + 1)
        ).otherwise(0.0)

    return F.aggregate(
        "buckets",
        F.struct(F.lit(0), F.lit(0)).cast("STRUCT<bucket: LONG, count: LONG>"),
        accumulate,
        to_midpoint,
    )
