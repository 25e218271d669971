"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tastemill import settings
from tastemill.operators.frames import shuffle_partitions, compute_task_count
from tastemill.session import configured
from tastemill.sources.scratch import materialize

# Hot key detection samples about this many rows for a key at the hot key threshold.
SAMPLED_ROWS_PER_HOT_KEY = 100
# Grouping fewer rows than this is not worth another task.
MIN_GROUPING_TASK_ROWS = 50_000
# Use more salt buckets than tasks, because hash partitioning distributes a small number of buckets unevenly.
SALT_BUCKETS_PER_TASK = 8
# Maximum shuffled bytes per task for the build side of a hash join.
MAX_HASH_JOIN_BYTES = 64 << 20


def is_small(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_size_stats(aggregate: DataFrame) -> DataFrame:
    """Return ``aggregate`` with reliable size statistics.

    The planner estimates an aggregate to be about as large as its input, and would shuffle a huge
    table to join it with a thousand rows. Materializing the aggregate exposes its actual size.
    """
    return aggregate if is_small(aggregate) else materialize(aggregate)


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager:
    """Within this context, let AQE use shuffled hash joins to avoid sorting when all partitions of one side are small."""
    return configured(
        spark,
        {
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": MAX_HASH_JOIN_BYTES
        },
    )


def find_hot_keys(facts: DataFrame, key: str, fan_out: int = 1) -> DataFrame:
    """Return the values of ``key``, possibly null, whose estimated row count times ``fan_out`` would overload a task."""
    row_threshold = max(1, settings.HOT_KEY_ROWS.get(facts.sparkSession) // fan_out)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    counts = facts.select(key).sample(fraction, seed=0).groupBy(key).count()
    return materialize(
        counts.filter(F.col("count") >= row_threshold * fraction).select(key)
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    fan_out: int = 1,
    profile: DataFrame | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a large ``facts`` table to a ``dimension`` with about ``fan_out`` rows per ``key``.

    A small dimension is left to the planner, which broadcasts it. A large one is first filtered to
    the facts' join keys if those are few, and the join is salted if any key is hot. Pass ``profile``
    to read the keys from a table that is cheaper to scan than ``facts``; it must contain all their keys.
    When joining the same facts repeatedly, pass the result of ``find_hot_keys`` as ``hot``. ``how`` is
    'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if is_small(dimension):
        return facts.join(dimension, key, how)
    fact_keys = (facts if profile is None else profile).select(key)
    if is_small(fact_keys):
        dimension = dimension.join(fact_keys.distinct(), key, "left_semi")
    hot = (find_hot_keys(fact_keys, key, fan_out) if hot is None else hot).withColumn(
        "_hot", F.lit(True)
    )
    if not (n_hot := hot.count()):
        return facts.join(dimension, key, how)
    if n_hot <= settings.MAX_BROADCAST_VALUES.get(facts.sparkSession):
        hot = F.broadcast(hot)
        flagged = facts.join(hot, key, "left")
    else:
        flagged = _salted_join(facts, hot, key, "left", F.lit(True))
    is_hot = F.col("_hot").isNotNull()
    return _salted_join(
        flagged, dimension.join(hot, key, "left"), key, how, is_hot, spent=["_hot"]
    )


def join_summary(
    facts: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``summary`` to facts that are expensive to shuffle.

    Counts the summary and broadcasts it if it fits; otherwise falls back to ``join_dimension``.
    """
    summary = materialize(summary)
    if summary.count() * len(summary.columns) <= settings.MAX_BROADCAST_VALUES.get(
        facts.sparkSession
    ):
        return facts.join(F.broadcast(summary), key, how)
    return join_dimension(facts, summary, key, how)


def filter_by_keys(facts: DataFrame, allowed_keys: DataFrame, key: str) -> DataFrame:
    """Return the ``facts`` whose ``key`` occurs in ``allowed_keys``."""
    return join_dimension(facts, allowed_keys.select(key), key, "left_semi")


def compute_grouping_task_count(facts: DataFrame) -> int:
    """Return a task count large enough to aggregate ``facts`` with one group per row. Triggers a count."""
    spark = facts.sparkSession
    return compute_task_count(
        spark,
        facts.count(),
        MIN_GROUPING_TASK_ROWS,
        settings.GROUPING_TASK_ROWS.get(spark),
    )


def repartition_with_salt(
    facts: DataFrame, key: str, n_tasks: int, salt: Column
) -> DataFrame:
    """Repartition ``facts`` by ``key`` and a new salt bucket column, ``share``.

    Any grouping that includes both columns needs no further shuffle. The integer ``salt`` splits
    a hot key's rows into buckets. Other keys are not salted and have a null ``share``.
    """
    hot = find_hot_keys(facts, key)
    flagged = join_dimension(
        facts, hot.withColumn("_is_cut", F.lit(True)), key, "left", hot=hot
    )
    salt_bucket = F.when(
        F.col("_is_cut"), F.pmod(salt, F.lit(n_tasks * SALT_BUCKETS_PER_TASK))
    ).alias("share")
    return flagged.select(*facts.columns, salt_bucket).repartition(
        n_tasks, key, "share"
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    is_hot: Column,
    spent: Sequence[str] = (),
) -> DataFrame:
    """Join by spreading the hot keys' fact rows across all partitions and replicating their dimension rows to each.

    The salt is the row's source partition id. Unlike a row hash it also spreads exact
    duplicates, and unlike a random number it is deterministic across task retries.
    ``spent`` lists helper columns that only ``is_hot`` needs; they are dropped from both sides.
    """
    n_tasks = shuffle_partitions(facts.sparkSession)
    is_hot = is_hot | F.isnull(key)
    normalized_key = F.col(key).cast(
        "long" if isinstance(facts.schema[key].dataType, IntegralType) else "string"
    )
    hash_partition = F.pmod(F.hash(normalized_key), F.lit(n_tasks))
    salted_facts = facts.withColumn(
        "_task",
        F.when(is_hot, F.spark_partition_id() % n_tasks).otherwise(hash_partition),
    )
    target_partitions = F.when(
        is_hot, F.sequence(F.lit(0), F.lit(n_tasks - 1))
    ).otherwise(F.array(hash_partition))
    replicated_dim = dimension.filter(F.isnotnull(key)).withColumn(
        "_task", F.explode(target_partitions)
    )
    left, right = (
        side.drop(*spent).repartitionById(n_tasks, "_task")
        for side in (salted_facts, replicated_dim)
    )
    if how in ("left_semi", "left_anti"):
        # Use an outer join, because the planner would push a semi or anti join below the repartition.
        dimension_keys = (
            right.select(key, "_task").distinct().withColumn("_member", F.lit(True))
        )
        flagged = left.join(dimension_keys, [key, "_task"], "left")
        return flagged.filter(F.isnull("_member") == (how == "left_anti")).drop(
            "_task", "_member"
        )
    return left.join(right, [key, "_task"], how).drop("_task")
