"""Matrix factorization by alternating least squares with count-weighted regularization.

Minimizes the squared prediction error plus lambda times each vector's squared norm, weighted by
its rating count (Zhou, Wilkinson, Schreiber and Pan, 2008), the same objective as ``pyspark.ml``'s ALS.
That estimator does not suit this data. It rejects ids wider than 32 bits and does not support warm
starts. It has no row weights, so all duplicate ratings from a shared account end up in one task.
It also makes separate passes over the data for every model in a grid search.

This implementation first aggregates those duplicates into weighted (user, item) cells, then trains
all models together using one of two strategies:

- ``broadcast_sweeps`` keeps the cells in their partitions and broadcasts the item vectors, if they
  fit the broadcast limit;
- ``shuffle_sweeps`` joins cells and vectors, and has no size limit.

Both produce the same vectors up to floating-point rounding.
"""

from tastemill.operators.als.params import SEED, AlsParams
from tastemill.operators.als.training import (
    continue_training,
    train,
    train_implicit,
    train_in_waves,
    train_many,
)

__all__ = [
    "SEED",
    "AlsParams",
    "continue_training",
    "train",
    "train_implicit",
    "train_in_waves",
    "train_many",
]
