"""Retrain the model and promote the new version only if it has a lower RMSE on held-out ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import rmse
from tastemill.operators import als
from tastemill.operators.als import AlsParams
from tastemill.sources.models import ModelRegistry


def evaluate_challenger(
    registry: ModelRegistry,
    ratings: DataFrame,
    holdout: DataFrame,
    params: AlsParams = AlsParams(),
    batch_id: int | None = None,
) -> dict:
    """Train a challenger on ``ratings`` and promote it if it outperforms the serving model on ``holdout``.

    The challenger is reloaded from the registry, and the models are compared on the rows that both
    can score. If there are none, the serving model is retained. Returns the recorded decision.
    """
    previous_version = registry.version_in_service()
    candidate_version = registry.add(als.train(ratings, params))
    scored = registry.load(previous_version).score(
        holdout.select("user_id", "item_id", "rating")
    )
    scored = registry.load(candidate_version).score(
        scored.withColumnRenamed("score", "stored_score")
    )
    metrics = scored.agg(
        F.count("*").alias("n_scored"),
        rmse(F.col("stored_score") - F.col("rating")).alias("stored_rmse"),
        rmse(F.col("score") - F.col("rating")).alias("new_rmse"),
    )
    evaluation = metrics.withColumn(
        "promoted", (F.col("new_rmse") < F.col("stored_rmse")).eqNullSafe(True)
    ).first()
    decision = {
        "candidate_version": candidate_version,
        "previous_version": previous_version,
        **evaluation.asDict(),
    }
    registry.record(decision, batch_id)
    return decision
