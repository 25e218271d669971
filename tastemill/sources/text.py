"""Read headerless delimited text: ``user::item::rating::ts`` ratings and ``item::title::genres`` catalogs.

Parsing is permissive and never fails on or drops a line. Each line gets its typed fields and a
``reason`` column, which is null for valid lines and otherwise identifies the first parse error.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill import settings
from tastemill.functions import fields

SEPARATOR = "::"

# Parsers for the leading fields of each record type, in order. Each returns null for invalid input.
RATING_FIELDS = {
    "user_id": fields.integer,
    "item_id": fields.integer,
    "rating": fields.decimal,
    "ts": fields.integer,
}
CATALOG_FIELDS = {
    "item_id": fields.integer,
    "title": fields.any_text,
    "genres": fields.non_empty_text,
}


class MalformedLineError(ValueError):
    """A malformed line was found while loading in strict mode."""


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a file, directory or glob into ``line``, ``file_uri`` and sortable ``line_id`` columns.

    Files are ordered by path. The ordering does not depend on how Spark splits them across tasks.
    """
    position = F.struct(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path, recursiveFileLookup=True).select(
        *_line_columns(encoding), position.alias("line_id")
    )


def stream_lines(
    spark: SparkSession, input_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Stream the files that land in ``input_dir`` as ``line`` and ``file_uri`` columns."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.MAX_BATCH_BYTES.get(spark)
    )
    return reader.text(input_dir, recursiveFileLookup=True).select(
        *_line_columns(encoding)
    )


def parse_rating_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    return _parse_lines(lines, RATING_FIELDS, separator)


def parse_catalog_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    return _parse_lines(lines, CATALOG_FIELDS, separator)


def filter_malformed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull())


def extract_rating_records(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one rating per valid line, without deduplicating."""
    return parsed.filter(F.col("reason").isNull()).select(*RATING_FIELDS, *extra_cols)


def extract_catalog_entries(parsed: DataFrame) -> DataFrame:
    """Return one entry per item, taken from its last valid line."""
    latest_entry = F.max_by(F.struct("title", "genres"), "line_id")
    return (
        parsed.filter(F.col("reason").isNull())
        .groupBy("item_id")
        .agg(latest_entry.alias("last"))
        .select("item_id", "last.*")
    )


def _line_columns(encoding: str) -> list[Column]:
    line = (
        F.col("value")
        if encoding.upper() == "UTF-8"
        else F.decode(F.col("value").cast("binary"), encoding)
    )
    return [line.alias("line"), F.col("_metadata.file_path").alias("file_uri")]


def _parse_lines(
    lines: DataFrame, parsers: dict[str, Callable[[Column], Column]], separator: str
) -> DataFrame:
    if not separator:
        raise ValueError("the separator must not be empty")
    # Lines never contain a newline, and splitting on one character avoids a regex per line. Exploding
    # a single-element array stops the optimizer from inlining the expression into every downstream filter.
    newline_delimited = F.replace("line", F.lit(separator), F.lit("\n"))
    tokens = F.explode(F.array(F.split(newline_delimited, "\n", len(parsers) + 1)))
    parsed_fields = [
        parse(F.get("_pieces", index)).alias(name)
        for index, (name, parse) in enumerate(parsers.items())
    ]
    reason = F.when(F.size("_pieces") < len(parsers), "field_count")
    for name in parsers:
        reason = reason.when(F.col(name).isNull(), name)
    return (
        lines.withColumn("_pieces", tokens)
        .select("*", F.inline(F.array(F.struct(*parsed_fields))))
        .withColumn("reason", reason)
        .drop("_pieces")
    )
