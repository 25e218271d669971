import random

import pytest

from tastemill.llm import plans
from tastemill.llm.line_dedup import (
    delete_repeated_runs,
    line_fingerprints,
    find_repeated_runs,
)
from tests.llm.samples import as_multiset, make_documents, generate_prose, split_words
from tests.support import get_physical_plan, collect_sorted_tuples


def remove_duplicate_windows(texts, min_lines, min_words=51):
    """Deduplicate line windows by brute force, yielding (cleaned text, n_lines, n_deleted) for each text."""
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices, deleted = [
            n for n, line in enumerate(lines) if split_words(line)
        ], set()
        for width in range(1, min_lines + 1):
            for window in zip(*(nonblank_indices[shift:] for shift in range(width))):
                content = tuple(lines[n] for n in window)
                if content in seen and (
                    width == min_lines
                    or len(split_words(" ".join(content))) >= min_words
                ):
                    deleted.update(window)
                seen.add(content)
        for prev_index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if {prev_index, next_index} <= deleted:
                deleted.update(range(prev_index, next_index))
        yield "\n".join(line for n, line in enumerate(lines) if n not in deleted), len(
            lines
        ), len(deleted)


@pytest.mark.parametrize(
    ("min_lines", "alphabet"), [(1, "abcdefgh"), (3, "abcdefg"), (5, "abc")]
)
def test_winnowing_matches_brute_force(spark, strategy, min_lines, alphabet):
    rng = random.Random(min_lines)
    lines = [*alphabet, "a", "a", "", " \t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(60)]
    cleaned = delete_repeated_runs(
        make_documents(spark, list(enumerate(texts))), min_lines
    ).drop("runs")
    assert collect_sorted_tuples(cleaned) == [
        (n, *result)
        for n, result in enumerate(remove_duplicate_windows(texts, min_lines))
    ]


@pytest.mark.parametrize("min_lines", [3, 4])
def test_finds_and_merges_windows_of_any_width_meeting_min_words(
    spark, strategy, min_lines
):
    rng = random.Random(min_lines)
    lines = [*(generate_prose(n, 1 + n % 7) for n in range(14)), "", " \t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(20))) for _ in range(80)]
    cleaned = delete_repeated_runs(
        make_documents(spark, list(enumerate(texts))), min_lines, 7
    ).drop("runs")
    assert collect_sorted_tuples(cleaned) == [
        (n, *result)
        for n, result in enumerate(remove_duplicate_windows(texts, min_lines, 7))
    ]


def test_removes_one_or_two_line_duplicates_over_fifty_words(spark):
    line_51, line_50, line_25, other_line_25, line_26 = (
        generate_prose(seed, n, n) for seed, n in enumerate([51, 50, 25, 25, 26])
    )
    original = f"title\n{line_51}\na\n{line_50}\nb\n{line_25}\n{line_26}\nc\n{line_25}\n{other_line_25}"
    too_short = f"{line_50}\nx\n{line_25}\n{other_line_25}"
    cases = [
        (original, original, []),
        (line_51, "", [(0, 0, 0, 1)]),
        (f"top\n{line_25}\n\n{line_26}\nend", "top\nend", [(1, 3, 0, 5)]),
        (f"title\n{line_51}\nnew", "new", [(0, 1, 0, 0)]),
        (too_short, too_short, []),
    ]
    cleaned = delete_repeated_runs(
        make_documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    results = [
        (row.text, list(map(tuple, row.runs)))
        for row in cleaned.orderBy("doc_id").collect()
    ]
    assert results == [case[1:] for case in cases]


def test_match_extends_in_both_directions_and_records_source(spark):
    docs = make_documents(
        spark, [(7, "x\na\nb\n\nc\nd\ne\ny\na\nb"), (2, "top\na\nb\nc\nd\ne"), (1, "c")]
    )
    results = {row.doc_id: row for row in delete_repeated_runs(docs).collect()}
    assert results[7].text == "x\ny\na\nb" and [
        tuple(run) for run in results[7].runs
    ] == [(1, 6, 2, 1)]
    assert results[2].text == "top\na\nb\nc\nd\ne" and results[1].runs == []


def test_winnowing_has_expected_fingerprint_density(spark):
    docs = make_documents(spark, [(1, generate_prose(1, 12 * 2000))])
    assert line_fingerprints(docs, 7).count() == pytest.approx(2000 * 2 / 8, rel=0.1)


def test_duplicate_rows_are_aggregated_before_merging_runs(spark):
    docs = make_documents(spark, [(1, "a\nb\nc\nd"), *[(2, "x\na\nb\nc\nd")] * 3000])
    cleaned = delete_repeated_runs(docs).select("doc_id", "text", "n_deleted")
    assert as_multiset(cleaned.collect()) == {
        (1, "a\nb\nc\nd", 0): 1,
        (2, "x", 4): 3000,
    }
    plan_below_window = get_physical_plan(find_repeated_runs(docs)).rpartition(
        "Window"
    )[2]
    assert "Aggregate" in plan_below_window.partition("Join")[0]


def test_handles_edge_case_rows(spark, folder, rows):
    expected = [
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id not in (37, 38)
    ]
    expected += [(37, ""), (38, rows[23][1].rpartition("\n")[2] + " end")]
    cleaned = plans.delete_repeated_lines(spark, folder).select("doc_id", "text")
    assert as_multiset(cleaned.collect()) == as_multiset(expected)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    ids, texts, *_ = zip(*sorted(sample_rows))
    expected = [
        (doc_id, *result)
        for doc_id, result in zip(ids, remove_duplicate_windows(texts, 3))
    ]
    assert (
        collect_sorted_tuples(
            plans.delete_repeated_lines(spark, sample_dir).drop("runs")
        )
        == expected
    )
