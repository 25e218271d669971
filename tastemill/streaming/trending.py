"""Sliding-window rankings of items by the number of distinct users rating them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.ratings import filter_rating_events
from tastemill.operators.recommend import REPORT_LENGTH
from tastemill.operators.windows import top_k_per_group
from tastemill.sources.scratch import materialize
from tastemill.streaming.base import LiveJob, increment_sums, deduplicate_stream


class TrendingItems(LiveJob):
    """Maintains (period_start, trend_rank, item_id, n_users) for whole-day windows that slide by one day.

    Distinct user counts never decrease, so a period's new top k can only come from its previous
    top k and the items whose counts just changed. This avoids re-ranking all items in each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_days: int = 7,
        k: int = REPORT_LENGTH,
    ):
        super().__init__(spark, folder)
        self.period_days = period_days
        self.k = k
        self.counts = self.table("counts", ["period_start", "item_id"])
        self.charts = self.table("charts", ["period_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_rating_events(stream).select(
            F.col("rated_at").cast("date").alias("day"), "item_id", "user_id"
        )
        period_starts = F.array(
            *(F.date_sub("day", offset) for offset in range(self.period_days))
        )
        return deduplicate_stream(
            events.select(
                F.explode(period_starts).alias("period_start"), "item_id", "user_id"
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_user_counts = materialize(
            batch.groupBy(*self.counts.keys).agg(F.count("*").alias("n_users"))
        )
        increment_sums(self.counts, new_user_counts, batch_id)
        candidates = self.counts.read(only=new_user_counts.drop("n_users"))
        if self.charts.exists():
            previous_top_k = self.charts.read(
                only=new_user_counts.select("period_start").distinct()
            ).drop("trend_rank")
            combined = candidates.unionByName(previous_top_k)
            candidates = combined.groupBy("period_start", "item_id").agg(
                F.max("n_users").alias("n_users")
            )
        top_k = top_k_per_group(
            candidates,
            "period_start",
            [F.desc("n_users"), "item_id"],
            self.k,
            "trend_rank",
        )
        self.charts.upsert(
            top_k.select("period_start", "trend_rank", "item_id", "n_users"), batch_id
        )

    def result(self) -> DataFrame:
        return self.charts.read()
