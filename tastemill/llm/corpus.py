"""Shared helpers for corpus operators: word matching, document keys and filtering by key."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.frames import repartition_small_input
from tastemill.operators.windows import top_k_per_group

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a small corpus across all cores in deterministic order. A large corpus is returned unchanged."""
    repartitioned = repartition_small_input(docs, "doc_id")
    return (
        docs
        if repartitioned is docs
        else repartitioned.sortWithinPartitions("doc_id", "text")
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def doc_key(*extra_cols: str) -> Column:
    """Build a key from doc_id and a hash of the text and ``extra_cols``, to disambiguate null or duplicate ids.

    The struct itself is never null, and joins compare its fields with null-safe equality.
    """
    # Match the key's type when read back from a table. A mismatch would add a shuffle to joins.
    return F.struct("doc_id", F.xxhash64(text_or_empty(), *extra_cols)).cast(
        "STRUCT<doc_id: LONG, hash: LONG>"
    )


def deduplicate_by_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one (doc_key, row) per key, where the ``row`` struct holds all columns of ``docs``.

    Duplicates are dropped map-side, and a subsequent join on the key needs no additional shuffle.
    """
    keyed = docs.select(
        doc_key(*extra_cols).alias("doc_key"), F.struct("*").alias("row")
    )
    tie_breaker = F.col("row").dropFields("text").cast("string")
    return top_k_per_group(keyed, "doc_key", [tie_breaker], 1, "copy").drop("copy")


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unmodified row of ``docs`` for each doc_key that also appears in ``keys``."""
    return (
        deduplicate_by_key(docs)
        .join(keys.select("doc_key").distinct(), "doc_key")
        .select("row.*")
    )


def sliding_windows(values: Column, width: int, count: Column) -> Column:
    """Return the first ``count`` sliding windows of an array as null-padded structs with fields '0', '1', etc."""
    return F.arrays_zip(
        *(
            F.slice(values, offset + 1, count).alias(str(offset))
            for offset in range(width)
        )
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for each element that a lambda in ``func`` processes."""
    return F.transform(F.array(value), func)[0]
