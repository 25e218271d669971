"""Streaming jobs that maintain the current rating per user and item, and the totals per item.

The latest event, ordered by ``rated_at`` and then ``event_id``, determines the current rating.
Taking the maximum is unaffected by duplicate or out-of-order events. It also retains deletions
as tombstones, so a late-arriving older event cannot restore a deleted rating.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.ratings import is_finite
from tastemill.streaming.base import LiveJob, increment_sums

USER_ITEM_KEYS = ["user_id", "item_id"]


class CurrentRatings(LiveJob):
    """Maintains (user_id, item_id, rating, event_id), deleting the row when a rating is withdrawn."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.votes = self.table("votes", USER_ITEM_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        rating = F.when(is_finite("rating"), F.col("rating")).alias("rating")
        latest = stream.groupBy(*USER_ITEM_KEYS).agg(
            F.max(F.struct("rated_at", "event_id", rating)).alias("event")
        )
        return latest.select(*USER_ITEM_KEYS, "event.rating", "event.event_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.votes.upsert(batch, batch_id, delete=F.isnull("rating"))

    def result(self) -> DataFrame:
        return self.votes.read()


class ItemTotals(CurrentRatings):
    """Also maintains vote counts per item and rating value, retracting each vote that is replaced.

    Integer counts make retraction exact, whereas a running sum would lose precision on very large ratings.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.totals = self.table("totals", ["item_id", "rating"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Update the totals first: if the job fails between the writes, a retry no longer needs the old votes.
        changes = batch.withColumn("sign", F.isnotnull("rating").cast("int")).fillna(
            {"rating": 0.0}
        )
        if self.votes.exists():
            changes = changes.unionByName(
                self.votes.read(only=batch.select(*USER_ITEM_KEYS)).withColumn(
                    "sign", F.lit(-1)
                )
            )
        increment_sums(
            self.totals,
            changes.groupBy(*self.totals.keys).agg(F.sum("sign").alias("n_votes")),
            batch_id,
        )
        super().apply(batch, batch_id)

    def result(self) -> DataFrame:
        """Return (item_id, title, n_votes, mean_rating) for every item with at least one event."""
        rating_sum = F.sum(F.col("n_votes") * F.col("rating")).alias("total")
        item_totals = (
            self.totals.read()
            .groupBy("item_id")
            .agg(F.sum("n_votes").alias("n_votes"), rating_sum)
        )
        with_titles = item_totals.join(self.catalog, "item_id", "left")
        return with_titles.select(
            "item_id",
            "title",
            "n_votes",
            F.try_divide("total", "n_votes").alias("mean_rating"),
        )
