"""Strict parsers for the fields of a delimited line. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.ratings import is_finite

# A cast alone would also accept padded integers, "NaN", "4d" and hexadecimal floats.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def integer(text: Column) -> Column:
    """Parse a 64-bit integer written as ASCII digits with an optional sign."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def decimal(text: Column) -> Column:
    """Parse a finite double, allowing a decimal point, an exponent and surrounding spaces."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def any_text(text: Column) -> Column:
    return text


def non_empty_text(text: Column) -> Column:
    return F.when(text != "", text)


def source_file_name(file_uri: Column) -> Column:
    """Extract the logical source file name from a file URI.

    This is the base name, or the partition value for part files in a ``file_name=<name>``
    directory. Inputs too large for a single writer arrive in that layout.
    """
    parent_dir = F.substring_index(F.substring_index(file_uri, "/", -2), "/", 1)
    partition_value = _unescape(_unescape(F.substring_index(parent_dir, "=", -1)))
    base_name = _unescape(F.substring_index(file_uri, "/", -1))
    return (
        F.when(parent_dir == "file_name=__HIVE_DEFAULT_PARTITION__", "")
        .when(parent_dir.startswith("file_name="), partition_value)
        .otherwise(base_name)
    )


def _unescape(text: Column) -> Column:
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)
