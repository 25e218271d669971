"""Load delimited files into typed tables and upsert later batches into them.

Malformed lines are always written to a quarantine table, unchanged and with a rejection reason, as
are the names of files that Spark skips because they begin with '_' or '.'. A strict load then fails
with an error naming one of them, before the target table is modified.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.fields import source_file_name
from tastemill.operators.frames import create_local_dataframe
from tastemill.operators.ratings import get_latest_ratings
from tastemill.sources import files, text
from tastemill.sources.scratch import materialize, release
from tastemill.sources.table import Table

RATING_KEY = ["user_id", "item_id"]


@dataclass(frozen=True)
class LineFormat:
    separator: str = text.SEPARATOR
    encoding: str = "UTF-8"
    strict: bool = False


def quarantine_table(spark: SparkSession, source: str, output: str) -> Table:
    """Return the table of records rejected from ``source``, stored once per distinct batch (``delivery``)."""
    return Table(
        spark, f"{output}/quarantine/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    )


def load_ratings(
    spark: SparkSession,
    source: str,
    output: str,
    lines: LineFormat = LineFormat(),
    overwrite: bool = False,
) -> DataFrame:
    """Write all valid ratings to the ``ratings`` table under ``output`` and return its contents."""
    table = Table(spark, f"{output}/ratings").require_unpublished(overwrite)
    parsed = _parse_and_quarantine(spark, _parse_ratings, source, output, lines)
    table.replace(text.extract_rating_records(parsed))
    release(parsed)
    return table.read()


def load_catalog(
    spark: SparkSession,
    source: str,
    output: str,
    lines: LineFormat = LineFormat(),
    overwrite: bool = False,
) -> DataFrame:
    """Write each item's last valid entry to the ``catalog`` table under ``output`` and return its contents."""
    table = catalog_table(spark, output).require_unpublished(overwrite)
    parsed = _parse_and_quarantine(
        spark, text.parse_catalog_lines, source, output, lines
    )
    return table.replace(text.extract_catalog_entries(parsed)).read()


def catalog_table(
    spark: SparkSession, output: str, initial: DataFrame | None = None
) -> Table:
    """Return the catalog table under ``output``, initializing it from ``initial`` if it does not exist."""
    table = Table(spark, f"{output}/catalog", keys=["item_id"])
    return table if initial is None or table.exists() else table.replace(initial)


def latest_ratings_table(
    spark: SparkSession, output: str, initial: DataFrame | None = None
) -> Table:
    """Return the table of latest ratings per user and item, initializing it from ``initial`` if it does not exist."""
    table = Table(spark, f"{output}/latest_ratings", keys=RATING_KEY)
    if initial is None or table.exists():
        return table
    return table.replace(
        get_latest_ratings(initial).withColumn("origin", F.lit("stored"))
    )


def merge_ratings(
    spark: SparkSession, source: str, output: str, lines: LineFormat = LineFormat()
) -> DataFrame:
    """Upsert incoming rating files into ``latest_ratings_table`` and return the merged table.

    The latest ``ts`` takes precedence. Ties prefer an incoming row over a stored one, then the
    higher rating. This is a total order, so merges are idempotent and order-independent.
    Only the buckets of users with inserted or updated rows are rewritten. The first merge
    initializes the table from the output of ``load_ratings``, if any.
    """
    incoming = text.extract_rating_records(
        _parse_and_quarantine(spark, _parse_ratings, source, output, lines)
    )
    ratings_table = Table(spark, f"{output}/ratings")
    table = latest_ratings_table(
        spark, output, initial=ratings_table.read() if ratings_table.exists() else None
    )
    updates = incoming = materialize(
        get_latest_ratings(incoming).withColumn("origin", F.lit("file"))
    )
    if table.exists():
        precedence = F.struct(
            "ts", (F.col("origin") == "file").alias("delivered"), "rating"
        )
        users = materialize(incoming.select("user_id").distinct())
        existing = table.read(only=users).select(*RATING_KEY, precedence.alias("held"))
        joined = incoming.join(existing, RATING_KEY, "left")
        updates = materialize(
            joined.filter(F.isnull("held") | (precedence > F.col("held"))).drop("held")
        )
    return table.merge(updates).read()


def merge_catalog(
    spark: SparkSession, source: str, output: str, lines: LineFormat = LineFormat()
) -> DataFrame:
    """Upsert a newer catalog file into ``catalog_table`` and return every item with its ``status``.

    The status is 'inserted', 'updated', 'unchanged', or 'absent' (missing from the file but retained).
    """
    table = catalog_table(spark, output)
    entry = F.struct("title", "genres")
    existing = table.read().select("item_id", entry.alias("old"))
    parsed = _parse_and_quarantine(
        spark, text.parse_catalog_lines, source, output, lines
    )
    incoming = text.extract_catalog_entries(parsed).select(
        "item_id", entry.alias("new")
    )
    status = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "absent")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("updated")
    )
    diff = materialize(
        existing.join(incoming, "item_id", "full").select(
            "item_id", "new", status.alias("status")
        )
    )
    table.merge(
        diff.filter(F.col("status").isin("inserted", "updated")).select(
            "item_id", "new.*"
        )
    )
    return table.read().join(diff.drop("new"), "item_id")


def _parse_ratings(lines: DataFrame, separator: str) -> DataFrame:
    return text.parse_rating_lines(lines.drop("line_id"), separator)


def _parse_and_quarantine(
    spark: SparkSession,
    parse: Callable[[DataFrame, str], DataFrame],
    source: str,
    output: str,
    lines: LineFormat,
) -> DataFrame:
    """Parse ``source`` in a single pass, quarantine malformed lines and return all parsed rows.

    Batches are identified by a content checksum, so rereading one adds no duplicate quarantine records.
    """
    files.require_input(spark, source)
    observation = Observation()
    is_malformed = F.isnotnull("reason")
    checksum = F.sum(F.shiftright(F.xxhash64("line"), 40)).alias("checksum")
    raw_lines = text.read_lines(spark, source, lines.encoding).observe(
        observation, checksum, F.count("*").alias("n_lines")
    )
    error_columns = {
        name: F.when(is_malformed, F.col(name)) for name in ("line", "file_uri")
    }
    parsed = materialize(parse(raw_lines, lines.separator).withColumns(error_columns))

    rejected = text.filter_malformed(parsed).select(
        source_file_name(F.col("file_uri")).alias("file_name"), "reason", "line"
    )
    if hidden_files := [
        {"file_name": path, "reason": "hidden_file"}
        for path in files.find_hidden_inputs(spark, source)
    ]:
        rejected = rejected.unionByName(
            create_local_dataframe(
                spark, hidden_files, "file_name STRING, reason STRING, line STRING"
            )
        )
    batch_id = hashlib.sha256(
        repr((sorted(observation.get.items()), hidden_files)).encode()
    ).hexdigest()[:16]
    table = quarantine_table(spark, source, output)
    if (
        not table.exists()
        or table.read().filter(F.col("delivery") == batch_id).isEmpty()
    ):
        table.append(
            rejected.select(
                F.lit(source).alias("source"), F.lit(batch_id).alias("delivery"), "*"
            )
        )
    if lines.strict and hidden_files:
        raise text.MalformedLineError(
            f"{hidden_files[0]['file_name']} cannot be read under that name"
        )
    if lines.strict and (line := rejected.first()):
        raise text.MalformedLineError(
            f"bad {line['reason']} in {line['file_name']}: {line['line']!r}"
        )
    return parsed
