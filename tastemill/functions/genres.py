"""Column expressions for parsing genre strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_names() -> Column:
    """Split ``genres`` on ``|`` into distinct non-empty names, preserving case and spaces. Null yields ``[]``."""
    return F.array_distinct(
        F.array_remove(F.split(F.coalesce("genres", F.lit("")), r"\|"), "")
    )
