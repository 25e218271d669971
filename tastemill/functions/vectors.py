"""Expressions over ``ARRAY<DOUBLE>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dot products up to this dimension are unrolled so they stay in whole-stage codegen.
MAX_UNROLLED_RANK = 32
# Derived scores are compared at this many decimal places, so that summation order cannot break a tie.
TIE_DECIMALS = 9


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two columns, summed left to right, or null if either is null."""
    if 0 < rank <= MAX_UNROLLED_RANK:
        return F.expr(
            " + ".join(
                [
                    "0D",
                    *(f"{left}[{index}] * {right}[{index}]" for index in range(rank)),
                ]
            )
        )
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def length(vector: str) -> Column:
    """Return the L2 norm, which is 0 only for an all-zero vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def score_desc(score: str) -> Column:
    """Return a descending sort expression for ``score`` rounded to ``TIE_DECIMALS`` decimal places."""
    return F.rint(F.col(score) * 10.0**TIE_DECIMALS).desc()


def seeded_vector(id_column: str, rank: int, seed: int) -> Column:
    """Generate a vector of pseudo-random values in [0, 1) from the id and seed, independent of partitioning."""
    elements = (
        f"pmod(xxhash64(bigint({id_column}), {index}, {seed}L), 1048576) / 1048576D"
        for index in range(rank)
    )
    return F.expr(f"array({', '.join(elements)})")
