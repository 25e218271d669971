"""Solve for user or item factors while holding the other side's factors fixed.

This folds in new users and items without retraining, and is one half of an ALS iteration.
Ratings are reduced to moments with partial aggregation, so even a user or item with a third of
all ratings shuffles only one row per task.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions import least_squares
from tastemill.functions.arrays import from_matrix, to_matrix
from tastemill.model import FactorModel
from tastemill.operators.joins import join_dimension

REG_PARAM = 0.1
OTHER_SIDE = {"user_id": "item_id", "item_id": "user_id"}


def ratings_to_cells(ratings: DataFrame) -> DataFrame:
    """Convert each rating to a rating matrix cell: (user_id, item_id) with a rating ``count`` and ``total``."""
    return ratings.select(
        "user_id", "item_id", F.lit(1.0).alias("count"), F.col("rating").alias("total")
    )


def moment_sums(rank: int) -> Column:
    """Build an aggregate expression that sums the moments of cells joined to the other side's ``features``."""
    terms = [
        f"count * features[{row}] * features[{column}]"
        for row, column in least_squares.upper_triangle_indices(rank)
    ]
    terms += [f"total * features[{row}]" for row in range(rank)] + ["count"]
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")


def aggregate_moments(
    key: str,
    cells: DataFrame,
    fixed_factors: DataFrame,
    rank: int,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Return (``key``, moments), aggregated over the cells whose other id has a vector in ``fixed_factors``."""
    join_key = OTHER_SIDE[key]
    with_vectors = join_dimension(
        cells, fixed_factors.select(join_key, "features"), join_key, hot=hot_keys
    )
    return with_vectors.groupBy(key).agg(moment_sums(rank).alias("moments"))


def solve_moments(df: DataFrame, rank: int, reg_param: float) -> DataFrame:
    """Add the least-squares solution ``features`` and ``n_ratings`` to rows with ``moments``."""

    @F.arrow_udf("array<double>")
    def solve_factors(moments: pa.Array) -> pa.Array:
        return from_matrix(
            least_squares.solve(
                to_matrix(moments, least_squares.n_moments(rank)), rank, reg_param
            )
        )

    return df.withColumns(
        {
            "features": solve_factors("moments"),
            "n_ratings": F.element_at("moments", -1).cast("long"),
        }
    )


def fold_in_users(
    model: FactorModel, ratings: DataFrame, reg_param: float = REG_PARAM
) -> DataFrame:
    """Return (user_id, features, n_ratings) for new users who rated items already in the model."""
    return _fold_in("user_id", ratings, model.users, model.items, model.rank, reg_param)


def fold_in_items(
    model: FactorModel, ratings: DataFrame, reg_param: float = REG_PARAM
) -> DataFrame:
    """Return (item_id, features, n_ratings) for new items rated by users already in the model."""
    return _fold_in("item_id", ratings, model.items, model.users, model.rank, reg_param)


def _fold_in(
    key: str,
    ratings: DataFrame,
    existing_factors: DataFrame,
    fixed_factors: DataFrame,
    rank: int,
    reg_param: float,
) -> DataFrame:
    cells = join_dimension(
        ratings_to_cells(ratings), existing_factors.select(key), key, "left_anti"
    )
    return solve_moments(
        aggregate_moments(key, cells, fixed_factors, rank), rank, reg_param
    ).drop("moments")
