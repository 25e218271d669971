"""Streaming ingestion of rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.fields import source_file_name
from tastemill.functions.ratings import SPLITS, split_name
from tastemill.operators.frames import create_local_dataframe
from tastemill.operators.joins import join_dimension, with_size_stats
from tastemill.sources import text
from tastemill.streaming.base import LiveJob


class RatingFileLoader(LiveJob):
    """Loads a stream of (file_uri, line) into a ratings table partitioned by split, quarantining malformed lines."""

    def __init__(
        self, spark: SparkSession, folder: str, separator: str = text.SEPARATOR
    ):
        super().__init__(spark, folder)
        self.separator = separator
        self.ratings = self.table("ratings", partition_by=["split"])
        self.rejected = self.table("rejected")

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = text.parse_rating_lines(stream, self.separator)
        return parsed.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        file_names = (
            batch.select("file_uri")
            .distinct()
            .withColumn("file_name", source_file_name(F.col("file_uri")))
        )
        batch = join_dimension(batch, with_size_stats(file_names), "file_uri")
        self.rejected.append(
            text.filter_malformed(batch).select("file_name", "reason", "line"), batch_id
        )
        self.ratings.append(
            text.extract_rating_records(batch, "file_name").withColumn(
                "split", split_name()
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return per-file counts of the lines written to each split and to quarantine."""
        lines = create_local_dataframe(self.spark, [], "file_name STRING, split STRING")
        if self.ratings.exists():
            rejected = self.rejected.read().select(
                "file_name", F.lit("rejected").alias("split")
            )
            lines = (
                self.ratings.read().select("file_name", "split").unionByName(rejected)
            )
        counts = (
            F.count_if(F.col("split") == name).alias(f"n_{name}")
            for name in (*SPLITS, "rejected")
        )
        return lines.groupBy("file_name").agg(*counts)
