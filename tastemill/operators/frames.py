"""General DataFrame helpers: small literal tables, bounded fetches and task counts."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Minimum and maximum input bytes for a compute-intensive task.
TASK_INPUT_BYTES = (32 << 10, 32 << 20)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as a parameter grid. Uses Arrow to avoid a Python task."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def fetch_if_at_most(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = frame.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks for ``total_size`` units of work.

    Uses up to one task per core while each gets about ``min_per_task`` units or more, and adds
    tasks as needed so that none exceeds ``max_per_task``.
    """
    return max(
        1,
        math.ceil(total_size / max_per_task),
        min(
            spark.sparkContext.defaultParallelism, math.ceil(total_size / min_per_task)
        ),
    )


def round_up_to_full_waves(spark: SparkSession, n_tasks: int) -> int:
    """If ``n_tasks`` exceeds the core count, round up to a multiple of it so the last wave uses every core."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_tasks if n_tasks <= n_cores else math.ceil(n_tasks / n_cores) * n_cores


def estimate_partition_count(frame: DataFrame) -> int:
    """Estimate a partition count from the input size of ``frame``, capped at the session's shuffle partitions."""
    spark = frame.sparkSession
    return min(
        shuffle_partitions(spark),
        compute_task_count(spark, estimate_input_bytes(frame), *TASK_INPUT_BYTES),
    )


def repartition_small_input(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-intensive input that Spark would otherwise process in a single task.

    Large inputs already use every core and are not shuffled again.
    """
    is_large = (
        estimate_input_bytes(frame)
        > frame.sparkSession.sparkContext.defaultParallelism * TASK_INPUT_BYTES[1]
    )
    return (
        frame if is_large else frame.repartition(estimate_partition_count(frame), *keys)
    )


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the total size in bytes of the source tables of ``frame`` from plan statistics."""
    scans = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )
