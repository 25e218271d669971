"""Monitor a model's prediction error and coverage on streaming ratings to detect drift."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.model import FactorModel
from tastemill.operators.evaluation import prediction_error
from tastemill.sources.scratch import materialize
from tastemill.streaming.base import LiveJob, increment_sums, deduplicate_rating_events


class ErrorMonitor(LiveJob):
    """Maintains additive metrics per ``rated_at`` date, counting each event once.

    User vectors are copied to a bucketed table at startup so that each batch reads only its users' vectors.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        late_after: str = "24 hours",
    ):
        super().__init__(spark, folder)
        self.model = model
        self.late_after = late_after
        self.days = self.table("days", ["rated_day"])
        self.vectors = self.table("vectors", bucket_by="user_id").replace(model.users)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_rating_events(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("received_at") > F.col("rated_at") + F.expr(
            f"INTERVAL {self.late_after}"
        )
        model = replace(
            self.model,
            users=materialize(
                self.vectors.read(only=batch.select("user_id").distinct())
            ),
        )
        increments = (
            model.score(batch, keep_unscored=True)
            .groupBy(F.col("rated_at").cast("date").alias("rated_day"))
            .agg(
                F.count("*").alias("n_events"),
                F.count_if(is_late).alias("n_late"),
                F.count("score").alias("n_scored"),
                F.sum(prediction_error() * prediction_error()).alias("squared_error"),
                F.sum(prediction_error()).alias("error"),
            )
        )
        increment_sums(self.days, increments, batch_id)

    def result(self) -> DataFrame:
        return self.days.read().select(
            "rated_day",
            "n_events",
            "n_late",
            "n_scored",
            F.sqrt(F.try_divide("squared_error", "n_scored")).alias("rmse"),
            F.try_divide("error", "n_scored").alias("mean_error"),
        )
