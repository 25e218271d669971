"""Column expressions for validating ratings, identifying likes and assigning dataset splits."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")
MIN_LIKED_RATING = 4.0
RATING_SCALE = (0.5, 5.0)
INT32_RANGE = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class SplitRule:
    """Buckets ratings by ``ts % modulus``. ``cuts`` holds the first validation bucket and the first test bucket."""

    modulus: int = 10
    cuts: tuple[int, int] = (6, 8)

    def __post_init__(self):
        if not 0 < self.cuts[0] <= self.cuts[1] <= self.modulus <= INT32_RANGE[1]:
            raise ValueError(
                f"the cuts must be in order, above 0 and within the modulus: {self}"
            )


DEFAULT_SPLIT = SplitRule()


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null yields null."""
    return F.abs(value) < math.inf


def is_complete() -> Column:
    return (
        F.isnotnull("user_id")
        & F.isnotnull("item_id")
        & F.isnotnull("rating")
        & F.isnotnull("ts")
    )


def is_valid() -> Column:
    return is_complete() & is_finite("rating")


def is_liked() -> Column:
    return F.col("rating") >= MIN_LIKED_RATING


def has_plausible_time() -> Column:
    """Check that ``ts`` is plausible as epoch seconds, rejecting zero, negative and millisecond values."""
    return F.col("ts").between(1, INT32_RANGE[1])


def split_bucket(split: SplitRule = DEFAULT_SPLIT) -> Column:
    """Return ``ts % modulus``. The remainder keeps its sign, so negative timestamps fall in the train split."""
    return (F.col("ts") % split.modulus).cast("int")


def split_name(split: SplitRule = DEFAULT_SPLIT) -> Column:
    bucket, (validation_start, test_start) = split_bucket(split), split.cuts
    return (
        F.when(bucket < validation_start, "train")
        .when(bucket < test_start, "validation")
        .otherwise("test")
    )


def in_split(name: str, split: SplitRule = DEFAULT_SPLIT) -> Column:
    return split_name(split) == name


def fold_index(n_folds: int) -> Column:
    """Assign one of ``n_folds`` folds (at most ten) by binning the timestamp's last digit, ignoring its sign."""
    return F.floor(F.abs(split_bucket()) * n_folds / 10).cast("int")


def rmse(error: Column) -> Column:
    """Aggregate the non-null errors into an RMSE. Returns null, rather than a misleading 0, if there are none."""
    return F.sqrt(F.avg(error * error))
