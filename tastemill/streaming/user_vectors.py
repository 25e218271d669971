"""Incremental updates of user vectors from streaming ratings, with item vectors held fixed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.model import vector_length
from tastemill.operators.fold_in import (
    REG_PARAM,
    ratings_to_cells,
    aggregate_moments,
    solve_moments,
)
from tastemill.sources.scratch import materialize
from tastemill.streaming.base import LiveJob, deduplicate_rating_events


class IncrementalUserVectors(LiveJob):
    """Maintains (user_id, features, n_ratings) for every user with a streamed rating of an item in the model.

    The history is read once and aggregated into one row of moments per user. Each batch adds its
    moments to those rows and solves for the vectors, so its cost is independent of a user's history size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        item_factors: DataFrame,
        reg_param: float = REG_PARAM,
    ):
        super().__init__(spark, folder)
        self.item_factors = item_factors
        self.rank = vector_length(item_factors)
        self.reg_param = reg_param
        self.vectors = self.table("vectors", ["user_id"])
        self.moments = self.table("moments", ["user_id"])
        if not self.moments.exists():
            self.moments.replace(self._moments_of(history))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_rating_events(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Upsert the vectors first: if the job fails between the writes, a retry still reads the pre-batch moments.
        previous_moments = self.moments.read(
            only=batch.select("user_id").distinct()
        ).toDF("user_id", "before")
        summed = F.coalesce(
            F.zip_with("moments", "before", lambda new, old: new + old), "moments"
        )
        joined = self._moments_of(batch).join(previous_moments, "user_id", "left")
        moments = materialize(joined.select("user_id", summed.alias("moments")))
        self.vectors.upsert(
            solve_moments(moments, self.rank, self.reg_param).drop("moments"), batch_id
        )
        self.moments.upsert(moments, batch_id)

    def result(self) -> DataFrame:
        return self.vectors.read()

    def _moments_of(self, ratings: DataFrame) -> DataFrame:
        return aggregate_moments(
            "user_id", ratings_to_cells(ratings), self.item_factors, self.rank
        )
