"""Document quality filters with adaptive thresholds per language and source.

Fixed cutoffs do not generalize: code forums are full of symbols, and German words are long. This
module builds a quantile sketch of each signal per (lang, source), derives outlier thresholds from
it, and joins documents to their group's thresholds. Texts are read once and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tastemill.functions.arrays import (
    lengths_to_offsets,
    flatten_with_row_indices,
    to_numpy,
)
from tastemill.llm.buffers import (
    IS_SPACE,
    to_binary_array,
    byte_lookup_table,
    iter_text_slices,
    to_utf8_buffer,
)
from tastemill.llm.corpus import WORD_PATTERN, repartition_small_corpus, text_or_empty
from tastemill.llm.sketches import (
    pack_sketches,
    quantile,
    build_sketches,
    trim_sketches,
)
from tastemill.operators.joins import join_dimension, join_summary
from tastemill.sources.scratch import materialize

IS_SYMBOL = byte_lookup_table(b"#*$%&|<>")
REPEAT_WINDOW = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as the ratio of two count columns.

    ``junk_spread`` controls how far from a narrow central range a value is an outlier even if it is common.
    ``min_spread`` keeps the thresholds from collapsing when all documents have the same value.
    """

    numerator: str
    denominator: str
    junk_spread: float
    min_spread: float = 0.02
    may_be_too_low: bool = False

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.6, may_be_too_low=True),
    "symbols": Signal("n_symbols", "n_words", 0.03),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.15),
    # One repeated trigram covers six words, or 0.12 of a minimum-length document.
    "repeated_words": Signal("n_repeat_words", "n_words", 0.15, min_spread=0.04),
    "capitals": Signal("n_capitals", "word_chars", 0.06),
    "digits": Signal("n_digits", "word_chars", 0.08),
}


@dataclass(frozen=True)
class QualityRules:
    """Base rules that exclude unusable documents from the sketches, plus outlier threshold settings.

    A signal's central range lies between its ``tail`` and ``1 - tail`` quantiles, so it is robust to
    an outlier fraction below ``tail``. Groups with fewer than ``min_group`` documents fall back to
    the merged sketch for their language, then to the global sketch.

    Most signals are zero across the central range, so thresholds are based on the tails. A value is
    always an outlier if its distance from the range exceeds ``reach * max(range width, junk_spread)``.
    Tails are estimated from the remaining values, excluding the most extreme ``far_tail`` fraction
    (at least ``strays`` values) so that no document determines its own threshold. Groups too small
    to estimate that quantile use the language-level tails, or failing that the global ones, if longer.
    Thresholds lie ``reach * max(range width, min_spread)`` beyond the tails.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 0.2
    reach: float = 3.0
    min_group: int = 100
    far_tail: float = 0.001
    strays: int = 2

    def base_failed(self) -> Column:
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


DEFAULT_RULES = QualityRules()


def compute_text_counts(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return each row's ``passthrough`` value, group (lang, source) and ``COUNT_COLUMNS`` over the full text."""
    counts = F.arrow_udf(
        _count_batches,
        StructType([StructField(name, LongType()) for name in COUNT_COLUMNS]),
    )(text_or_empty())
    text_counts = repartition_small_corpus(docs).select(
        passthrough.alias("row"),
        _group_key("lang", "source").alias("group"),
        counts.alias("n"),
    )
    return text_counts.select("row", "group", "n.*")


def build_signal_sketches(
    text_counts: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Build sketches (group, signal, bucket, count) from the documents that pass the base rules."""
    signal_map = F.create_map(
        *(
            part
            for name, signal in SIGNALS.items()
            for part in (F.lit(name), signal.value())
        )
    )
    signal_values = text_counts.filter(~rules.base_failed()).select(
        "group", F.explode(signal_map).alias("signal", "value")
    )
    return build_sketches(signal_values, ["group", "signal"], "value")


def compute_outlier_thresholds(
    sketches: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute thresholds (lowest, highest) per group and signal, with the sketch level used (0 group, 1 language, 2 global).

    ``sketches`` may be a union of sketches from multiple ingestion batches.
    """
    rollup_keys = [
        F.col("group"),
        _group_key("group.lang", None),
        _group_key(None, None),
    ]
    pools = F.array(
        *(
            F.struct(F.lit(level).alias("level"), key.alias("of"))
            for level, key in enumerate(rollup_keys)
        )
    )
    pooled = materialize(sketches).withColumn("pool", F.explode(pools))
    packed = pack_sketches(pooled, ["pool", "signal"])
    is_global = F.col("pool.level") == len(rollup_keys) - 1
    eligible = packed.filter((F.col("n") >= rules.min_group) | is_global)
    eligible = eligible.withColumn(
        "shows_tails", (F.col("n") * rules.far_tail >= rules.strays) | is_global
    )
    distributions = materialize(_summarize_distributions(eligible, rules))
    candidates = join_dimension(
        pooled.select("group", "pool").distinct(),
        distributions,
        "pool",
        fan_out=len(SIGNALS),
    )
    selected = candidates.groupBy("group", "signal").agg(
        F.min("pool.level").alias("level"),
        F.min_by("shape", "pool.level").alias("own"),
        F.min_by("shape", F.when(F.col("shows_tails"), F.col("pool.level"))).alias(
            "wider"
        ),
    )
    primary, fallback = F.col("own"), F.col("wider")
    margin = rules.reach * F.greatest(
        primary["high"] - primary["low"], _signal_attribute("min_spread")
    )
    lower_bound = F.greatest(
        primary["low"] - F.greatest(primary["below"], fallback["below"]) - margin,
        primary["floor"],
    )
    upper_bound = F.least(
        primary["high"] + F.greatest(primary["above"], fallback["above"]) + margin,
        primary["ceiling"],
    )
    is_two_sided = F.col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.may_be_too_low]
    )
    lower_bound = F.when(is_two_sided, lower_bound).otherwise(0.0)
    return selected.select(
        "group",
        "signal",
        "level",
        lower_bound.alias("lowest"),
        upper_bound.alias("highest"),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return doc_id, ``COUNT_COLUMNS``, base_failed, outliers (signals outside their thresholds) and kept per row.

    ``history`` is ``build_signal_sketches`` output from earlier batches, merged with the current sketches.
    Null or empty texts have no words and fail the base rules. A null language or source is a valid
    group key. Thresholds are inclusive. Duplicate rows are all counted and get the same result.
    Other columns are ignored.
    """
    flagged = _with_quality_flags(
        docs.select("doc_id", "text", "lang", "source"), F.col("doc_id"), rules, history
    )
    return flagged.select(
        F.col("row").alias("doc_id"), *COUNT_COLUMNS, "base_failed", "outliers", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    return (
        _with_quality_flags(docs, F.struct("*"), rules, history)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_flags(
    docs: DataFrame, passthrough: Column, rules: QualityRules, history: DataFrame | None
) -> DataFrame:
    text_counts = materialize(compute_text_counts(docs, passthrough))
    sketches = build_signal_sketches(text_counts, rules)
    thresholds = compute_outlier_thresholds(
        sketches if history is None else sketches.unionByName(history), rules
    )
    group_thresholds = thresholds.groupBy("group").agg(
        *(
            F.max(F.when(F.col("signal") == name, F.col(bound))).alias(
                f"{name}_{bound}"
            )
            for name in SIGNALS
            for bound in ("lowest", "highest")
        )
    )
    outlier_names = [
        F.when(
            ~signal.value().between(F.col(f"{name}_lowest"), F.col(f"{name}_highest")),
            name,
        )
        for name, signal in SIGNALS.items()
    ]
    return (
        join_summary(text_counts, group_thresholds, "group", "left")
        .withColumns(
            {
                "base_failed": rules.base_failed(),
                "outliers": F.array_compact(F.array(*outlier_names)),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def _summarize_distributions(packed: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each sketch's central range (low, high), hard limits (floor, ceiling) and tail lengths (below, above)."""
    low, high = F.col("low"), F.col("high")
    max_distance = rules.reach * F.greatest(
        high - low, _signal_attribute("junk_spread")
    )
    central_ranges = packed.withColumns(
        {"low": quantile(rules.tail), "high": quantile(1 - rules.tail)}
    )
    bounded = central_ranges.withColumns(
        {"floor": low - max_distance, "ceiling": high + max_distance}
    )
    tail_prob = F.greatest(F.lit(rules.far_tail), rules.strays / F.col("n"))
    below, above = (
        F.greatest(length, F.lit(0.0))
        for length in (low - quantile(tail_prob), quantile(1 - tail_prob) - high)
    )
    summary = F.struct(
        "low", "high", "floor", "ceiling", below.alias("below"), above.alias("above")
    )
    return trim_sketches(bounded, F.col("floor"), F.col("ceiling")).select(
        "pool", "signal", "shows_tails", summary.alias("shape")
    )


def _signal_attribute(field: str) -> Column:
    values = F.create_map(
        *(
            F.lit(part)
            for name, signal in SIGNALS.items()
            for part in (name, getattr(signal, field))
        )
    )
    return values[F.col("signal")]


def _group_key(lang_col: str | None, source_col: str | None) -> Column:
    columns = {"lang": lang_col, "source": source_col}
    return F.struct(
        *(
            (F.col(column) if column else F.lit(None)).cast("string").alias(name)
            for name, column in columns.items()
        )
    )


def _count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in iter_text_slices(batches):
        counts = _count_words(texts) | _count_lines(texts)
        yield pa.StructArray.from_arrays(
            [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS],
            COUNT_COLUMNS,
        )


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_buffer(texts)
    is_space = IS_SPACE[data]
    is_boundary = np.diff(is_space, prepend=True, append=True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = ~is_space[boundaries[:-1]]
    n_words = np.diff(np.searchsorted(boundaries[:-1][is_word], offsets))
    word_ids = _dictionary_codes(
        to_binary_array(
            data[~is_space], lengths_to_offsets(np.diff(boundaries)[is_word])
        )
    )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    row_indices = np.repeat(np.arange(len(texts)), n_words)
    return {
        "n_words": n_words,
        "word_chars": np.diff(offsets) - count_per_text(is_space | (data >> 6 == 0b10)),
        "n_symbols": count_per_text(IS_SYMBOL[data]),
        "n_capitals": count_per_text((data >= ord("A")) & (data <= ord("Z"))),
        "n_digits": count_per_text((data >= ord("0")) & (data <= ord("9"))),
        "n_repeat_words": np.bincount(
            row_indices[_in_repeated_window(word_ids, row_indices)],
            minlength=len(texts),
        ),
    }


def _in_repeated_window(word_ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Flag the words covered by an n-gram that repeats within the same text.

    N-gram ids are collision-free: they start from the row index and are re-encoded one word at a time.
    """
    starts = np.flatnonzero(
        row_indices[: 1 - REPEAT_WINDOW] == row_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = row_indices[starts]
    for shift in range(REPEAT_WINDOW):
        ngram_ids = _dictionary_codes(
            pa.array(ngram_ids * len(word_ids) + word_ids[starts + shift])
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), dtype=bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    row_indices, lines = flatten_with_row_indices(pc.split_pattern(texts, "\n"))
    has_word = to_numpy(pc.match_substring_regex(lines, WORD_PATTERN))
    distinct_keys = np.unique(
        (row_indices * len(lines) + _dictionary_codes(lines))[has_word]
    )
    n_lines = np.bincount(row_indices[has_word], minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_keys // len(lines), minlength=len(texts)),
    }


def _dictionary_codes(values: pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as dense integer codes, one per distinct value."""
    return to_numpy(values.dictionary_encode().indices).astype(np.int64)
