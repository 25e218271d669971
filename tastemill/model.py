"""Latent factor models, which predict a rating as the dot product of a user vector and an item vector."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import dot
from tastemill.operators.joins import join_dimension


@dataclass(frozen=True)
class FactorModel:
    """User factors (user_id, features) and item factors (item_id, features), with one row per id."""

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def of(cls, users: DataFrame, items: DataFrame) -> "FactorModel":
        """Build a model, inferring its rank from the vector length."""
        return cls(users, items, vector_length(items) or vector_length(users))

    @classmethod
    def from_sides(cls, vectors: DataFrame, rank: int) -> "FactorModel":
        """Build a model from (side, id, features) rows. The inverse of ``both_sides``."""
        users, items = (
            vectors.filter(F.col("side") == side).select(
                F.col("id").alias(f"{side}_id"), "features"
            )
            for side in ("user", "item")
        )
        return cls(users, items, rank)

    @classmethod
    def from_mllib(cls, model) -> "FactorModel":
        """Convert a fitted ``pyspark.ml.recommendation.ALSModel``."""
        users, items = (
            factors.selectExpr(
                f"bigint(id) AS {id_col}", "CAST(features AS ARRAY<DOUBLE>) AS features"
            )
            for id_col, factors in (
                ("user_id", model.userFactors),
                ("item_id", model.itemFactors),
            )
        )
        return cls(users, items, model.rank)

    def for_users(self, users: DataFrame) -> "FactorModel":
        """Return the model with its user factors filtered to ``users``."""
        return FactorModel(
            self.users.join(users.select("user_id"), "user_id", "left_semi"),
            self.items,
            self.rank,
        )

    def score(self, pairs: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Add the unclipped ``score`` to each row with a ``user_id`` and an ``item_id``.

        Rows missing either vector are dropped, or kept with a null score if ``keep_unscored`` is set.
        """
        joined = _with_vectors(
            pairs,
            self.users,
            self.items,
            "features",
            "left" if keep_unscored else "inner",
        )
        return joined.select(
            *pairs.columns, dot("_user", "_item", self.rank).alias("score")
        )

    def both_sides(self) -> DataFrame:
        """Return all user and item vectors as (side, id, features) rows."""
        return union_users_and_items(
            self.users.select("user_id", "features"),
            self.items.select("item_id", "features"),
        )


@dataclass(frozen=True)
class ModelSet:
    """Multiple models stored in shared user and item tables, so that two joins score them all.

    The ``vectors`` column holds one vector per model, or null if that model has none for the id.
    ``n_ratings`` is the number of ratings for the id in the training input.
    ``items_fit_broadcast`` indicates that the item vectors were counted and fit the broadcast limit.
    """

    users: DataFrame
    items: DataFrame
    ranks: Sequence[int]
    items_fit_broadcast: bool = False

    def model(self, index: int) -> FactorModel:
        users, items = (
            factors.select(id_col, F.col("vectors")[index].alias("features")).filter(
                F.isnotnull("features")
            )
            for id_col, factors in (("user_id", self.users), ("item_id", self.items))
        )
        return FactorModel(users, items, self.ranks[index])

    def score(self, pairs: DataFrame) -> DataFrame:
        """Return a row with a ``score`` for each input row and each ``model`` that has its user and item vectors."""
        exploded = self._joined(pairs).select(
            *pairs.columns, "_item", F.posexplode("_user").alias("model", "_u")
        )
        return self._scored(exploded, [*pairs.columns, "model"])

    def score_assigned(self, pairs: DataFrame) -> DataFrame:
        """Like ``score``, but score each row only with the model specified in its ``model`` column."""
        return self._scored(
            self._joined(pairs).withColumn("_u", F.col("_user")[F.col("model")]),
            pairs.columns,
        )

    def _joined(self, pairs: DataFrame) -> DataFrame:
        return _with_vectors(
            pairs, self.users, self.items, "vectors", "inner", self.items_fit_broadcast
        )

    def _scored(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        scores_by_rank = (
            F.when(F.size("_u") == rank, dot("_u", "_i", rank))
            for rank in sorted(set(self.ranks))
        )
        return (
            df.withColumn("_i", F.col("_item")[F.col("model")])
            .filter(F.isnotnull("_u") & F.isnotnull("_i"))
            .select(*output_cols, F.coalesce(*scores_by_rank).alias("score"))
        )


def vector_length(factors: DataFrame) -> int:
    """Return the length shared by the ``features`` vectors, or 0 if there are no rows."""
    row = factors.select(F.size("features")).first()
    return row[0] if row else 0


def union_users_and_items(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union user and item rows into one table keyed by (side, id). Their non-key columns must match."""
    user_rows, item_rows = (
        df.select(F.lit(side).alias("side"), "*").withColumnRenamed(f"{side}_id", "id")
        for side, df in (("user", users), ("item", items))
    )
    return user_rows.unionByName(item_rows)


def explode_vectors(
    vectors: DataFrame, *keys: str, also: Sequence[str] = ()
) -> DataFrame:
    """Explode vectors into one row per element, with a zero-based ``factor_index`` and a ``factor_value``."""
    return vectors.select(
        *keys, F.posexplode("features").alias("factor_index", "factor_value"), *also
    )


def _with_vectors(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    vector_col: str,
    how: str,
    items_fit_broadcast: bool = False,
) -> DataFrame:
    # Join users first, while the rows are still narrow, since that join is more likely to need a shuffle.
    with_users = join_dimension(
        pairs, users.select("user_id", F.col(vector_col).alias("_user")), "user_id", how
    )
    items = items.select("item_id", F.col(vector_col).alias("_item"))
    if items_fit_broadcast:
        return with_users.join(F.broadcast(items), "item_id", how)
    return join_dimension(with_users, items, "item_id", how, profile=pairs)
