"""Retrain the model as new ratings accumulate, without interrupting serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.times import epoch_micros
from tastemill.jobs.promotion import evaluate_challenger
from tastemill.operators.als import AlsParams
from tastemill.streaming.base import LiveJob, deduplicate_rating_events
from tastemill.streaming.serving import LiveRecommendationServer

RATING_COLUMNS = ["user_id", "item_id", "rating"]


class Retrainer(LiveJob):
    """Trains a challenger model once ``min_events`` new events have arrived since the previous one.

    The challenger is trained on the history and all events so far, except the most recent
    ``holdout_share`` of the new events. Neither it nor the champion has seen this holdout set, so it
    is used to compare them. ``server`` runs as a separate query and is switched atomically if the
    challenger wins; otherwise it is unchanged. Each server supports only one retrainer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        server: LiveRecommendationServer,
        history: DataFrame,
        params: AlsParams = AlsParams(),
        holdout_share: float = 0.2,
        min_events: int = 100,
    ):
        super().__init__(spark, folder)
        self.registry = server.registry
        self.server = server
        self.history = history
        self.params = params
        self.holdout_share = holdout_share
        self.min_events = min_events
        self.events = self.table("events")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_rating_events(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = self.events.append(
            batch.withColumn("batch_id", F.lit(batch_id)), batch_id
        ).read()
        received_at = epoch_micros("received_at")
        is_new = F.col("batch_id") > self.registry.last_decided_batch()
        holdout_start = F.percentile_approx(received_at, 1 - self.holdout_share)
        n_new, cutoff = events.filter(is_new).agg(F.count("*"), holdout_start).first()
        if n_new and n_new >= self.min_events:
            is_held_out = is_new & (received_at >= cutoff)
            train_ratings = self.history.select(*RATING_COLUMNS).unionByName(
                events.filter(~is_held_out).select(*RATING_COLUMNS)
            )
            evaluate_challenger(
                self.registry,
                train_ratings,
                events.filter(is_held_out),
                self.params,
                batch_id,
            )
        self.server.follow_registry()

    def result(self) -> DataFrame:
        """Return the model promotion decisions made so far."""
        return self.registry.decisions()
