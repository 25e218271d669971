"""Deduplicate runs of lines across a corpus by winnowing, using only DataFrame functions.

1. Select: the minimum of each window of line hashes is a fingerprint (Schleimer, Wilkerson and
   Aiken, 2003). A window is ``min_lines`` lines, or fewer with at least ``min_words`` words, since a
   line may be a whole paragraph. Identical windows select the same line, so no repeated run is missed.
2. Join: keep only the positions whose fingerprint occurs more than once.
3. Extend: expand each position into every window that selected it, and match each window to the
   earliest one with the same content. Merge adjacent or overlapping matches into maximal runs.
4. Delete those runs.

Positions are joined to an aggregate rather than compared pairwise, so even a line shared by a third
of the corpus costs one row per occurrence. Text is shuffled at most once, in step 4.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.corpus import (
    WORD_PATTERN,
    evaluate_once,
    doc_key,
    repartition_small_corpus,
    sliding_windows,
    text_or_empty,
)
from tastemill.operators.joins import (
    is_small,
    join_dimension,
    with_size_stats,
    filter_by_keys,
)
from tastemill.sources.scratch import materialize


def line_fingerprints(
    docs: DataFrame, min_lines: int, min_words: int | None = None
) -> DataFrame:
    """Return the lines selected by winnowing: doc_key, ordinal (among non-blank lines), fingerprint and context.

    ``hashes`` and ``numbers`` cover the selected line and ``min_lines - 1`` lines on either side.
    ``windows`` lists the windows whose rightmost minimum is the fingerprint, each as its width and the
    number of lines before the fingerprint. Without ``min_words``, every window has ``min_lines`` lines.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    radius = min_lines - 1

    def build_line_struct(line: Column, line_number: Column) -> Column:
        n_words = F.regexp_count(line, F.lit(WORD_PATTERN)).alias("n_words")
        return F.when(
            line.rlike(WORD_PATTERN),
            F.struct(
                F.xxhash64(line).alias("hash"), line_number.alias("number"), n_words
            ),
        )

    lines = F.array_compact(
        F.transform(F.split(text_or_empty(), "\n"), build_line_struct)
    )
    hashed = repartition_small_corpus(docs.select("doc_id", "text")).select(
        doc_key().alias("doc_key"), lines.alias("lines")
    )
    padded = F.concat(F.array_repeat(F.lit(None), radius), "lines")
    context_windows = sliding_windows(padded, 2 * radius + 1, F.size("lines"))
    positions = hashed.select(
        "doc_key", F.posexplode(context_windows).alias("ordinal", "around")
    )

    neighbours = [F.col("around")[str(offset)] for offset in range(2 * radius + 1)]
    hashes = [line["hash"] for line in neighbours]
    current_hash = hashes[radius]
    left_extent = _count_leading_true(
        [line_hash >= current_hash for line_hash in reversed(hashes[:radius])]
    )
    right_extent = _count_leading_true(
        [line_hash > current_hash for line_hash in hashes[radius + 1 :]]
    )

    def is_valid_window(width: int, n_before: int) -> Column:
        is_minimum = (F.col("left") >= n_before) & (
            F.col("right") >= width - 1 - n_before
        )
        if width == min_lines:
            return is_minimum
        return is_minimum & (
            sum(line["n_words"] for line in neighbours[radius - n_before :][:width])
            >= min_words
        )

    widths = [min_lines] if min_words is None else range(1, min_lines + 1)
    windows = [
        F.when(
            is_valid_window(width, n_before),
            F.struct(F.lit(width).alias("width"), F.lit(n_before).alias("before")),
        )
        for width in widths
        for n_before in range(width)
    ]
    selected = positions.withColumns(
        {"left": left_extent, "right": right_extent}
    ).filter(F.isnotnull(F.coalesce(*windows)))
    return selected.select(
        "doc_key",
        "ordinal",
        current_hash.alias("fingerprint"),
        F.array_compact(F.array(*windows)).alias("windows"),
        F.array(*hashes).alias("hashes"),
        F.array(*(line["number"] for line in neighbours)).alias("numbers"),
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int | None = 51
) -> DataFrame:
    """Find maximal runs of lines covered by windows of ``min_lines`` lines or ``min_words`` words seen earlier.

    Earlier means in a document with a smaller id (nulls first) or earlier in the same document. Lines
    are compared by a 64-bit hash of all their bytes, and blank lines are skipped. Returns doc_key,
    first_line and last_line (zero-based, inclusive), plus source_doc_id and source_line, which locate
    the first occurrence of the widest window at the start of the run.
    """
    fingerprints = materialize(line_fingerprints(docs, min_lines, min_words))
    repeated_fingerprints = with_size_stats(
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    windows = materialize(
        _extend_fingerprints(
            filter_by_keys(fingerprints, repeated_fingerprints, "fingerprint"),
            min_lines,
        )
    )

    position = F.struct("doc_key", "first_line")
    first_occurrences = windows.groupBy("content").agg(
        F.min(position).alias("source"), F.count("*").alias("count")
    )
    matches = join_dimension(
        windows,
        with_size_stats(first_occurrences.filter("count > 1").drop("count")),
        "content",
    )
    # Duplicate rows share a doc_key. Deduplicate first to avoid skew in the task that merges their windows.
    duplicates = matches.filter(position != F.col("source")).drop("content").distinct()

    widest_first = F.struct("ordinal", -F.col("width"))
    doc_window = Window.partitionBy("doc_key").orderBy("ordinal", F.desc("width"))
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_run = F.col("ordinal") > F.max(F.col("ordinal") + F.col("width")).over(
        preceding_window
    )
    with_run_ids = duplicates.withColumn("apart", is_new_run).withColumn(
        "run", F.count_if("apart").over(doc_window)
    )
    runs = with_run_ids.groupBy("doc_key", "run").agg(
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        F.min_by("source.doc_key.doc_id", widest_first).alias("source_doc_id"),
        F.min_by("source.first_line", widest_first).alias("source_line"),
    )
    return runs.drop("run")


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int | None = 51
) -> DataFrame:
    """Remove the runs from ``find_repeated_runs`` and return doc_id, text, n_lines, n_deleted and runs per row.

    Blank lines inside a run are removed with it, and the first occurrence of any line is always kept.
    Null text is returned as empty. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. Other columns are ignored.
    """
    run_struct = F.struct("first_line", "last_line", "source_doc_id", "source_line")
    doc_runs = find_repeated_runs(docs, min_lines, min_words)
    doc_runs = materialize(
        doc_runs.groupBy("doc_key").agg(
            F.sort_array(F.collect_list(run_struct)).alias("runs")
        )
    )
    # Use a hash join to avoid sorting the document text.
    docs_with_runs = docs.select(
        doc_key().alias("doc_key"), text_or_empty().alias("text")
    ).join(
        doc_runs if is_small(doc_runs) else doc_runs.hint("shuffle_hash"),
        "doc_key",
        "left",
    )
    runs = F.coalesce("runs", F.array())
    lines = F.split("text", "\n")
    n_deleted = F.aggregate(
        runs, F.lit(0), lambda acc, run: acc + run["last_line"] - run["first_line"] + 1
    )
    return docs_with_runs.select(
        "doc_key.doc_id",
        F.when(F.isnull("runs"), F.col("text"))
        .otherwise(evaluate_once(lines, _text_without_runs))
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        n_deleted.cast("long").alias("n_deleted"),
        runs.alias("runs"),
    )


def _extend_fingerprints(positions: DataFrame, min_lines: int) -> DataFrame:
    """Explode each fingerprint into one row per window in which it is the minimum."""
    start = min_lines - F.col("before")
    width = F.col("width")
    content_key = F.struct(
        "fingerprint", F.xxhash64(F.slice("hashes", start, width)).alias("lines")
    )
    return positions.select("*", F.inline("windows")).select(
        content_key.alias("content"),
        "doc_key",
        (F.col("ordinal") - F.col("before")).alias("ordinal"),
        "width",
        F.element_at("numbers", start).alias("first_line"),
        F.element_at("numbers", start + width - 1).alias("last_line"),
    )


def _count_leading_true(conditions: list[Column]) -> Column:
    """Count the ``conditions`` that are true before the first false or null one."""
    count = F.lit(0)
    for condition in reversed(conditions):
        count = F.when(condition, count + 1).otherwise(0)
    return count


def _text_without_runs(lines: Column) -> Column:
    starts = F.array_prepend(
        F.transform("runs.last_line", lambda last_line: last_line + 1), 0
    )
    stops = F.array_append("runs.first_line", F.size(lines))
    segments = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return F.array_join(F.flatten(segments), "\n")
