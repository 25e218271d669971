"""Size thresholds for selecting execution strategies. They do not affect exact results.

Each can be set on the session, for example ``--conf spark.tastemill.hotKeyRows=5000000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum number of vector elements (8 bytes each) to broadcast. Larger inputs are shuffled instead.
MAX_BROADCAST_VALUES = Setting("spark.tastemill.maxBroadcastValues", 4_000_000)

# Maximum number of item partial sums (8 bytes each) that a training task may hold in memory.
MAX_TASK_MOMENTS = Setting("spark.tastemill.maxTaskMoments", 32_000_000)

# Target ratings per training task, with at least one task per core.
TRAINING_TASK_RATINGS = Setting("spark.tastemill.trainingTaskRatings", 4_000_000)

# Target rows per task for high-cardinality aggregations, with at least one task per core.
GROUPING_TASK_ROWS = Setting("spark.tastemill.groupingTaskRows", 1_000_000)

# Vectors per side of one block when a search is too large to broadcast.
SEARCH_BLOCK_ROWS = Setting("spark.tastemill.searchBlockRows", 50_000)

# Side length, in items, of each task's tile of the co-like count matrix.
CO_LIKE_TILE_ITEMS = Setting("spark.tastemill.coLikeTileItems", 2_048)

# Approximate row count at which a join key is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.tastemill.hotKeyRows", 1_000_000)

# Target bucket size for stored tables. A lookup reads one bucket per key.
TABLE_BUCKET_BYTES = Setting("spark.tastemill.tableBucketBytes", 16 << 20)

# Maximum input bytes per streaming micro-batch, so a backlog is processed in bounded batches.
MAX_BATCH_BYTES = Setting("spark.tastemill.maxBatchBytes", 8 << 30)
