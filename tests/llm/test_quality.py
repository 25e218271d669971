import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm import plans, quality, sketches
from tests.llm.samples import as_multiset, make_documents, generate_prose, split_words
from tests.support import make_df, collect_sorted_tuples

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def make_text_with_symbols(seed):
    return generate_prose(seed, 90).replace(" ", " # ", 25 + seed % 10)


def make_text_with_digits(seed, n_numbers):
    numbers = random.Random(seed).sample(range(10_000, 100_000), n_numbers)
    return " ".join([generate_prose(seed, 90), *map(str, numbers)])


def make_text_with_duplicate_lines(seed):
    """Return a ten-line text in which four lines duplicate an earlier line."""
    return generate_prose(seed, 90, line_words=18).replace("\n", "\nmore\n") + "\nmore"


def test_counts_match_reference_on_edge_cases(spark, folder, rows, strategy):
    results = plans.judge_quality(spark, folder).select(*BASE_COLUMNS, "kept").collect()
    assert as_multiset(row[:-1] for row in results) == as_multiset(
        expected_base_counts(*row[:2]) for row in rows
    )
    assert {row.doc_id for row in results if row.kept == row.base_failed} == {36}


def test_counts_handle_repetition_and_irregular_whitespace(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é#",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\u00a0",
        "a b a ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(400)
    ]
    assert collect_sorted_tuples(
        quality.evaluate_quality(make_documents(spark, rows)).select(*BASE_COLUMNS)
    ) == [expected_base_counts(*row) for row in rows]


def test_outlier_thresholds_vary_by_source(spark, strategy):
    rows = [(n, generate_prose(n, 90), "en", "news") for n in range(200)]
    rows += [(n, make_text_with_symbols(n), "en", "forum") for n in range(200, 230)]
    groups = [("en", "news"), ("en", "newcomer"), (None, None)]
    rows += [
        (1000 + n, make_text_with_symbols(5), *group) for n, group in enumerate(groups)
    ]
    docs = make_documents(spark, rows)
    rules = quality.QualityRules(min_group=20)
    rejected_df = (
        quality.evaluate_quality(docs, rules)
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    assert collect_sorted_tuples(rejected_df) == [
        (1000, ["symbols"]),
        (1001, ["symbols"]),
        (1002, ["symbols"]),
    ]


def test_outlier_thresholds_use_tail_when_signal_is_mostly_zero(spark):
    rows = [
        (n, generate_prose(n, 90), "en", ("news", "sport")[n % 2]) for n in range(4000)
    ]
    rows += [
        (n, make_text_with_digits(n, 21), "en", "sport") for n in range(4000, 4100)
    ]
    rows += [
        (n, make_text_with_duplicate_lines(n), "en", "sport") for n in range(4100, 4200)
    ]
    rows += [
        (5000, make_text_with_digits(4000, 21), "en", "news"),
        (5001, make_text_with_duplicate_lines(4100), "en", "news"),
    ]
    rejected_df = (
        quality.evaluate_quality(make_documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    assert collect_sorted_tuples(rejected_df) == [
        (5000, ["digits"]),
        (5001, ["duplicate_lines"]),
    ]


def test_rare_and_frequent_outliers_do_not_inflate_small_source_thresholds(spark):
    rows = [
        (n, make_text_with_symbols(n) if n < 20 else generate_prose(n, 90))
        for n in range(200)
    ]
    rows += [
        (200, make_text_with_digits(200, 21)),
        (201, make_text_with_duplicate_lines(201)),
    ]
    rejected_df = (
        quality.evaluate_quality(make_documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    assert collect_sorted_tuples(rejected_df) == [
        *((n, ["symbols"]) for n in range(20)),
        (200, ["digits"]),
        (201, ["duplicate_lines"]),
    ]


def test_historical_sketches_apply_to_new_batch(spark):
    previous_batch = make_documents(
        spark, [(n, generate_prose(n, 90)) for n in range(120)]
    )
    history = quality.build_signal_sketches(
        quality.compute_text_counts(previous_batch, F.col("doc_id"))
    )
    new_batch = make_documents(
        spark, [(n, make_text_with_symbols(n)) for n in range(3)]
    )
    assert quality.drop_low_quality(new_batch).count() == 3
    assert quality.drop_low_quality(new_batch, history=history).count() == 0


def test_merged_sketches_match_full_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(500))
    values_df = make_df(
        spark,
        "one INT, part INT, value DOUBLE",
        [(1, n % 7, value) for n, value in enumerate(values)],
    )
    partial_sketches = sketches.build_sketches(values_df, ["one", "part"], "value")
    assert collect_sorted_tuples(
        sketches.merge(partial_sketches, ["one"])
    ) == collect_sorted_tuples(sketches.build_sketches(values_df, ["one"], "value"))
    probabilities = {"a": 0.1, "b": 0.5, "c": 0.99}
    _, n, *estimates = sketches.estimate_quantiles(
        partial_sketches, ["one"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert n == 3500 and estimates == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


def test_drop_low_quality_returns_passing_rows_unchanged(docs):
    filtered_df = quality.drop_low_quality(docs)
    expected = [
        row
        for row in docs.collect()
        if len(split_words(row.text)) >= 50 and row.doc_id != 36
    ]
    assert filtered_df.columns == docs.columns and as_multiset(
        filtered_df.collect()
    ) == as_multiset(expected)


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    labeled_df = plans.judge_quality(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_counts_match_reference_on_sample_corpus(spark, sample_dir, sample_rows):
    expected = sorted(expected_base_counts(*row[:2]) for row in sample_rows)
    assert (
        collect_sorted_tuples(
            plans.judge_quality(spark, sample_dir).select(*BASE_COLUMNS)
        )
        == expected
    )
