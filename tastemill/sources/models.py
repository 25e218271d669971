"""Save, load and export factor models, and track the serving version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.model import FactorModel
from tastemill.operators.frames import create_local_dataframe
from tastemill.sources.exports import read_export, write_export
from tastemill.sources.table import Table

DECISION_SCHEMA = (
    "candidate_version INT, previous_version INT, n_scored BIGINT, stored_rmse DOUBLE, new_rmse DOUBLE, "
    "promoted BOOLEAN"
)


def save_model(model: FactorModel, path: str, overwrite: bool = False) -> int:
    """Atomically save the rank and the user and item factors, and return the new version number."""
    table = Table(
        model.items.sparkSession, path, partition_by=["side"]
    ).require_unpublished(overwrite)
    return table.replace(model.both_sides(), rank=model.rank).version()


def load_model(
    spark: SparkSession, path: str, version: int | None = None
) -> FactorModel:
    """Load a saved model, defaulting to the latest version. Raise if it is incomplete or corrupt."""
    table = Table(spark, path)
    version = version or table.version()
    rank = table.properties(version).get("rank")
    if rank is None:
        raise ValueError(f"{path} holds a table that is not a model")
    return FactorModel.from_sides(table.read(version), rank)


def export_item_vectors(
    item_factors: DataFrame, path: str, overwrite: bool = False
) -> None:
    """Export item vectors as JSON Lines to text files directly under ``path``."""
    write_export(
        item_factors.select(F.to_json(F.struct("item_id", "features"))),
        path,
        "text",
        overwrite,
    )


def read_item_export(spark: SparkSession, path: str) -> DataFrame:
    """Return each exported JSON ``record`` with its parsed item ID and vector."""
    parsed = F.from_json(
        "value", "item_id BIGINT, features ARRAY<DOUBLE>", {"mode": "FAILFAST"}
    )
    records = read_export(spark, path, "text").withColumn("parsed", parsed)
    return records.select(
        "parsed.item_id", F.col("value").alias("record"), "parsed.features"
    )


class ModelRegistry:
    """Versioned model store with a log of promotion decisions that determines the serving version.

    A promotion takes effect when it is logged, so a version is served only after it is fully saved
    and its metrics are recorded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._models = f"{path}/models"
        self._decisions = Table(spark, f"{path}/decisions")

    def bootstrap(self, model: FactorModel) -> "ModelRegistry":
        """Register and promote ``model`` unless the registry is already initialized."""
        if not self._decisions.exists():
            self.record({"candidate_version": self.add(model), "promoted": True})
        return self

    def add(self, model: FactorModel) -> int:
        """Save a new version without promoting it."""
        return save_model(model, self._models, overwrite=True)

    def load(self, version: int) -> FactorModel:
        return load_model(self.spark, self._models, version)

    def record(self, decision: dict, batch_id: int | None = None) -> None:
        self._decisions.append(
            create_local_dataframe(self.spark, [decision], DECISION_SCHEMA), batch_id
        )

    def last_decided_batch(self) -> int:
        return self._decisions.last_batch()

    def decisions(self) -> DataFrame:
        return self._decisions.read()

    def version_in_service(self) -> int:
        return (
            self.decisions()
            .filter("promoted")
            .agg(F.max("candidate_version"))
            .first()[0]
        )
