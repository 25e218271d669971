"""Predict vectors for cold-start items from their genre names.

A predicted vector is an intercept vector plus one weight vector per genre. These are fitted by ridge
regression on the catalog items that already have a vector. The intercept is not regularized, and
genres that never occur in those items have zero weight.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill import settings
from tastemill.functions.arrays import (
    from_matrix,
    flatten_with_row_indices,
    to_matrix,
    to_numpy,
)
from tastemill.functions.genres import genre_names
from tastemill.functions.vectors import dot
from tastemill.operators.frames import fetch_if_at_most
from tastemill.operators.joins import join_dimension
from tastemill.sources.scratch import materialize

# The intercept is fitted as a dummy genre shared by all items. No real genre name can contain the separator.
INTERCEPT_NAME = "|"
# The conjugate gradient solver stops when the squared residual has shrunk by this factor.
TOLERANCE = 1e-26


def vectors_from_genres(
    item_factors: DataFrame, catalog: DataFrame, rank: int, reg_param: float = 1.0
) -> DataFrame:
    """Predict (item_id, features) for the catalog items that have no vector in ``item_factors``."""
    item_genres = catalog.select(
        "item_id", F.array_append(genre_names(), INTERCEPT_NAME).alias("names")
    )
    examples = item_genres.join(item_factors.select("item_id", "features"), "item_id")
    max_names = math.isqrt(settings.MAX_BROADCAST_VALUES.get(catalog.sparkSession))
    vocabulary = fetch_if_at_most(
        _explode_genre_names(examples).select("name").distinct(), max_names
    )
    if vocabulary is None:
        weights = _fit_iteratively(examples, rank, reg_param)
    else:
        weights = _fit_directly(
            examples, vocabulary["name"].combine_chunks().sort(), rank, reg_param
        )
    cold_items = _explode_genre_names(
        item_genres.join(item_factors, "item_id", "left_anti")
    )
    return (
        join_dimension(cold_items, weights, "name")
        .groupBy("item_id")
        .agg(_vector_sum("weight", rank).alias("features"))
    )


def _fit_directly(
    examples: DataFrame, names: pa.Array, rank: int, reg_param: float
) -> DataFrame:
    """Solve the normal equations on the driver and return (name, weight).

    Spark aggregates the equations, whose size depends on the vocabulary, not on the number of items.
    """

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_indices, flat_names = flatten_with_row_indices(batch["names"])
            design_matrix = np.zeros((batch.num_rows, len(names)))
            design_matrix[item_indices, to_numpy(pc.index_in(flat_names, names))] = 1
            sums = design_matrix.T @ np.hstack(
                [design_matrix, to_matrix(batch["features"], rank)]
            )
            row, column = np.nonzero(sums)
            yield pa.record_batch(
                {"row": row, "column": column, "value": sums[row, column]}
            )

    partial_sums = examples.select("names", "features").mapInArrow(
        compute_partial_sums, "row BIGINT, column BIGINT, value DOUBLE"
    )
    row, column, value = map(
        to_numpy, partial_sums.groupBy("row", "column").sum("value").toArrow().columns
    )
    equations = np.zeros((len(names), len(names) + rank))
    equations[row, column] = value
    penalties = np.diag(reg_param * to_numpy(pc.not_equal(names, INTERCEPT_NAME)))
    weights = np.linalg.solve(
        equations[:, : len(names)] + penalties, equations[:, len(names) :]
    )
    return examples.sparkSession.createDataFrame(
        pa.table({"name": names, "weight": from_matrix(weights)})
    )


def _fit_iteratively(examples: DataFrame, rank: int, reg_param: float) -> DataFrame:
    """Fit (name, weight) with the preconditioned conjugate gradient method, which scales to any vocabulary size."""
    item_genres = materialize(_explode_genre_names(examples))
    penalty = F.when(F.col("name") == INTERCEPT_NAME, 0.0).otherwise(reg_param)
    sq_norm_expr = F.sum(dot("residual", "residual", rank) / F.col("diagonal"))
    zero_vector = F.array_repeat(F.lit(0.0), rank)
    state = materialize(
        item_genres.groupBy("name")
        .agg(
            _vector_sum("features", rank).alias("residual"),
            (F.count("*") + penalty).alias("diagonal"),
        )
        .withColumns({"weight": zero_vector, "direction": zero_vector})
    )
    initial_sq_norm = prev_sq_norm = sq_norm = state.agg(sq_norm_expr).first()[0]
    while sq_norm > TOLERANCE * initial_sq_norm:
        state = state.withColumn(
            "direction",
            _linear_combination(
                1 / F.col("diagonal"), "residual", sq_norm / prev_sq_norm, "direction"
            ),
        )
        directions = join_dimension(
            item_genres.drop("features"), state.select("name", "direction"), "name"
        )
        effects = directions.groupBy("item_id").agg(
            _vector_sum("direction", rank).alias("effect")
        )
        responses = (
            item_genres.join(effects, "item_id")
            .groupBy("name")
            .agg(_vector_sum("effect", rank).alias("response"))
        )
        state = state.join(responses, "name").withColumn(
            "response", _linear_combination(1.0, "response", penalty, "direction")
        )
        state = materialize(state)
        step = sq_norm / state.agg(F.sum(dot("direction", "response", rank))).first()[0]
        state = state.withColumns(
            {
                "weight": _linear_combination(1.0, "weight", step, "direction"),
                "residual": _linear_combination(1.0, "residual", -step, "response"),
            }
        ).drop("response")
        prev_sq_norm = sq_norm
        sq_norm = state.agg(sq_norm_expr).first()[0]
    return state.select("name", "weight")


def _explode_genre_names(items: DataFrame) -> DataFrame:
    return items.withColumn("name", F.explode("names")).drop("names")


def _vector_sum(vector_col: str, rank: int) -> Column:
    return F.array(*(F.sum(F.col(vector_col)[index]) for index in range(rank))).cast(
        "array<double>"
    )


def _linear_combination(
    left_coef: Column | float, left: str, right_coef: Column | float, right: str
) -> Column:
    return F.zip_with(left, right, lambda a, b: left_coef * a + right_coef * b)
