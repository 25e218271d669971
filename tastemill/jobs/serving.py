"""Batch inference: recommendation reports for selected users and a serving table for all users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tastemill.model import FactorModel
from tastemill.operators.frames import create_local_dataframe
from tastemill.operators.recommend import (
    LIST_LENGTH,
    REPORT_LENGTH,
    with_catalog_details,
    recommend,
)
from tastemill.sources.models import load_model
from tastemill.sources.scratch import materialize
from tastemill.sources.table import Table

Users = int | Sequence[int] | DataFrame


def to_users_df(spark: SparkSession, users: Users) -> DataFrame:
    """Validate an id, a sequence of ids or a DataFrame with a ``user_id`` column, and return the distinct ids."""
    if not isinstance(users, DataFrame):
        ids = list(users) if isinstance(users, Sequence) else [users]
        if not ids or not all(
            type(user_id) is int and -(2**63) <= user_id < 2**63 for user_id in ids
        ):
            raise ValueError(
                f"user ids must be one or more 64-bit integers, not {users!r}"
            )
        users = create_local_dataframe(
            spark, [{"user_id": user_id} for user_id in ids], "user_id BIGINT"
        )
    if "user_id" not in users.columns or not isinstance(
        users.schema["user_id"].dataType, IntegralType
    ):
        raise ValueError("a table of users needs an integer column user_id")
    return users.select(F.col("user_id").cast("long")).dropna().distinct()


def write_report(
    model_path: str,
    users: Users,
    ratings: DataFrame,
    catalog: DataFrame,
    output: str,
    k: int = REPORT_LENGTH,
    overwrite: bool = False,
) -> DataFrame:
    """Load a saved model, then write and return the top ``k`` unseen items for ``users``, with titles."""
    spark = ratings.sparkSession
    users = to_users_df(spark, users)
    table = Table(spark, output).require_unpublished(overwrite)
    recs = recommend(load_model(spark, model_path), ratings, catalog, users, k)
    return table.replace(with_catalog_details(recs, catalog)).read()


def publish_lists(
    model: FactorModel,
    ratings: DataFrame,
    catalog: DataFrame,
    output: str,
    k: int = LIST_LENGTH,
) -> Table:
    """Atomically replace the serving table with the top ``k`` recommendations for every user."""
    table = Table(ratings.sparkSession, output, keys=["user_id"])
    return table.replace(recommend(model, ratings, catalog, k=k), list_length=k)


def refresh_lists(
    table: Table,
    model: FactorModel,
    ratings: DataFrame,
    catalog: DataFrame,
    new_ratings: DataFrame,
) -> DataFrame:
    """Replace newly rated items in the published recommendations and return the rank changes.

    ``new_ratings`` holds all (user_id, item_id) pairs rated since ``ratings``. Only users with such
    an item in their list are rescored and rewritten, so repeating a refresh is a no-op. The
    result is (user_id, item_id, old_rank, new_rank, score), where old_rank is null for added
    items and new_rank is null for removed items.
    """
    join_keys = ["user_id", "item_id"]
    new_pairs = new_ratings.select(*join_keys).distinct()
    affected_users = materialize(
        table.read()
        .join(new_pairs, join_keys, "left_semi")
        .select("user_id")
        .distinct()
    )
    old_recs = table.read(only=affected_users)
    rated_pairs = ratings.select(*join_keys).unionByName(new_pairs)
    new_recs = materialize(
        recommend(
            model,
            rated_pairs,
            catalog,
            affected_users,
            table.properties()["list_length"],
        )
    )
    if not affected_users.isEmpty():
        table.upsert(
            affected_users.join(new_recs, "user_id", "left"), delete=F.isnull("item_id")
        )
    return (
        old_recs.toDF("user_id", "old_rank", "item_id", "old_score")
        .join(
            new_recs.toDF("user_id", "new_rank", "item_id", "new_score"),
            join_keys,
            "full",
        )
        .filter(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
        .select(
            *join_keys,
            "old_rank",
            "new_rank",
            F.coalesce("new_score", "old_score").alias("score"),
        )
    )
