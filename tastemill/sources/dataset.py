"""The recommender's input tables, stored as Parquet files or directories under one data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill import settings
from tastemill.model import FactorModel
from tastemill.operators.ratings import filter_valid_ratings

# Explicit schemas avoid a schema inference job on every read.
SCHEMAS = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT",
    "movies": "item_id BIGINT, title STRING, genres STRING",
    "rating_lines": "line_id BIGINT, file_name STRING, line STRING",
    "movie_lines": "line_id BIGINT, line STRING",
    "user_factors": "user_id BIGINT, features ARRAY<DOUBLE>",
    "item_factors": "item_id BIGINT, features ARRAY<DOUBLE>",
    "rec_requests": "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP_NTZ",
    "score_pairs": "user_id BIGINT, item_id BIGINT",
    "rating_feed": (
        "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, "
        "rated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
}


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: StructType | str
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.MAX_BATCH_BYTES.get(spark)
    )
    return reader.schema(schema).parquet(landing_dir)


@dataclass
class Dataset:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table without filtering invalid rows."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def ratings(self) -> DataFrame:
        """Valid historical ratings: rows with no null fields and a finite rating."""
        return filter_valid_ratings(self.table("ratings"))

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def model(self) -> FactorModel:
        """The stored model currently used for serving."""
        return FactorModel.of(self.table("user_factors"), self.table("item_factors"))

    @cached_property
    def requested_users(self) -> DataFrame:
        return self.table("rec_requests").select("user_id").dropna().distinct()
