"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm import pii, plans, spans, tagging
from tastemill.llm.tagger import Tagger
from tastemill.llm.tagging import tagged_spans
from tests.llm.samples import as_multiset, make_documents, generate_prose
from tests.support import collect_sorted_tuples


def passes_luhn(digits):
    return (
        sum(
            int(d) if n % 2 == 0 else sum(map(int, str(2 * int(d))))
            for n, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def expected_base_report(doc_id, text):
    def find_matches(pattern):
        return [
            (m.span(), m[0], re.sub("[^0-9]", "", m[0]))
            for m in re.finditer(pattern, text or "")
        ]

    matches = {
        "email": find_matches(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        "ip": [
            m
            for m in find_matches(r"[0-9]+(\.[0-9]+){3}")
            if max(map(int, m[1].split("."))) <= 255
        ],
        "card": [
            m
            for m in find_matches(r"[0-9]([\x20-]?[0-9])+")
            if 13 <= len(m[2]) <= 19 and passes_luhn(m[2])
        ],
        "phone": [
            m
            for m in find_matches(r"\+[0-9][\x20().0-9-]+[0-9]")
            if 9 <= len(m[2]) <= 15
        ],
    }
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}"
        for kind in matches
        for (start, end), *_ in matches[kind]
    )
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def planted(seed):
    """Return a text containing one synthetic PII value, and that value's (kind, start, end) span."""
    rng = random.Random(seed)
    kind, value = [
        (
            "email",
            f"{generate_prose(-seed, 1).lower()}{rng.randrange(99)}@mail{seed % 9}.example.com",
        ),
        ("ip", ".".join(str(rng.randrange(256)) for _ in range(4))),
        ("card", str(rng.randrange(10**15, 10**16))),
        ("phone", f"+1 ({rng.randrange(1000):03}) 555-{rng.randrange(10000):04}"),
    ][seed % 4]
    prefix = generate_prose(seed, 5 + seed % 90)
    return f"{prefix} {value} {generate_prose(seed + 0.5, 30)}", (
        kind,
        len(prefix) + 1,
        len(prefix) + 1 + len(value),
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(
        make_documents(
            spark,
            [
                (n, planted(n)[0] if n < 100 else generate_prose(n, 90))
                for n in range(400)
            ],
        )
    )


def test_base_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@.._- (+a0😀",
        "b.c",
        "+1",
        "255.",
        "256.",
        "0007.",
        "1.2.3",
        "4242",
        "4242 4242 ",
        "4111111111111111",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(1500)]
    expected = [expected_base_report(*row) for row in rows]
    assert all(any(row[kind] for row in expected) for kind in (1, 2, 3, 4))
    detected = make_documents(spark, rows).select(
        "doc_id", pii.pii_spans(F.col("text")).alias("found")
    )
    grouped = detected.withColumn(
        "spans", spans.group_by_kind(F.col("found"), pii.BASE_KINDS)
    )
    assert (
        collect_sorted_tuples(spans.report(grouped, pii.BASE_KINDS).drop("n_added"))
        == expected
    )


def test_long_character_runs_are_scanned_in_linear_time(spark):
    text = f"{'a' * 500_000} {'1' * 500_000} {'9' * 5000}.1.1.1 1.2.3.4 x@y.z"
    detected = (
        make_documents(spark, [(1, text)])
        .select(pii.pii_spans(F.col("text")))
        .first()[0]
    )
    assert [text[span.start : span.end] for span in detected] == ["1.2.3.4", "x@y.z"]


def test_handles_edge_case_rows(spark, folder, rows):
    report = plans.tag_personal_data(spark, folder).drop("n_added")
    assert as_multiset(report.collect()) == as_multiset(
        expected_base_report(*row[:2]) for row in rows
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = Tagger.untrained(["x", "y"], rng, 3, 2).weights
    model = Tagger(
        ("x", "y"),
        {
            name: rng.normal(0, 0.5, values.shape)
            for name, values in initial_weights.items()
        },
    )
    symbols = rng.integers(0, 3, (6, 2))
    tags = np.stack(
        [
            model.tags_of([("x", -1, 2), ("y", 3, 5)], 6),
            model.tags_of([("y", 1, 9)], 6),
        ],
        axis=1,
    )
    assert tags.T.tolist() == [[2, 2, 0, 3, 4, 0], [0, 3, 4, 4, 4, 4]]
    loss, gradients = model.loss_and_gradients(symbols, tags)
    for name, values in model.weights.items():
        delta = 1e-7 * rng.normal(size=values.shape)
        perturbed_loss, _ = Tagger(
            model.kinds, model.weights | {name: values + delta}
        ).loss_and_gradients(symbols, tags)
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        ), name


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    transitions = rng.normal(size=(3, 3))
    emissions = rng.normal(size=(5, 3, 30)) + np.array([[1.5], [0], [0]])
    paths = [
        path
        for path in itertools.product(range(3), repeat=5)
        if (0, 2) not in itertools.pairwise(path)
    ]
    scores = [
        emissions[range(5), path].sum(axis=0) + transitions[path[:-1], path[1:]].sum()
        for path in paths
    ]
    decoded = Tagger(("x",), {"transitions": transitions}).decode(emissions)
    assert decoded.T.tolist() == [
        list(paths[best_index]) for best_index in np.argmax(scores, axis=0)
    ]


def test_tagger_finds_exact_held_out_spans_with_few_false_positives(tagger):
    texts, labels = zip(*map(planted, range(1000, 1400)))
    expected = {(row, *span) for row, span in enumerate(labels)}
    detected = set(tagged_spans(tagger, texts))
    assert len(detected & expected) >= 0.95 * max(len(detected), len(expected))
    clean_texts = [
        f"{generate_prose(n, 150)} in 1987, 12.5 of 300 on 2024-05-17 {generate_prose(-n, 150)}"
        for n in range(2000, 2200)
    ]
    assert len(list(tagged_spans(tagger, clean_texts))) <= 2


def test_spans_are_not_split_or_duplicated_at_window_boundaries(tagger):
    value = "+1 (202) 555-0143"
    starts = range(2 * tagging.CORE - 60, 2 * tagging.CORE + 40)
    texts = [
        f"{generate_prose(1, 200)[: start - 2]}a {value} {generate_prose(2, 90)}"
        for start in starts
    ]
    expected = [
        (row, "phone", start, start + len(value)) for row, start in enumerate(starts)
    ]
    assert list(tagged_spans(tagger, texts)) == expected
    dense_text = f"{value} and the rest " * 100
    assert [
        dense_text[start:end]
        for *_, start, end in tagged_spans(tagger, ["", dense_text, ""])
    ] == [value] * 100


def test_tagger_detects_pii_missed_by_base_rules(spark, tagger):
    text = "Write to anna [at] example [dot] com or ring (202) 555-0143 on the line and then 192.0.2.7 is in the list"
    docs = make_documents(
        spark, [(1, text), (2, None), (3, "On the one 4111111111111112 is mistyped")]
    )
    assert collect_sorted_tuples(
        pii.mask_personal_data(docs, tagger).select("doc_id", "text")
    ) == [
        (
            1,
            "Write to [likely_email] or ring [likely_phone] on the line and then [ip] is in the list",
        ),
        (2, None),
        (3, "On the one [likely_card] is mistyped"),
    ]


def test_tagger_learns_custom_labels_from_bounded_sample(spark):
    docs = make_documents(
        spark,
        [
            (n, f"{generate_prose(n, 40)} ID/{n:05}/X {generate_prose(-n, 40)}")
            for n in range(400)
        ],
    )
    start = F.instr("text", "ID/") - 1
    labels = F.array(
        F.struct(
            F.lit("badge").alias("kind"),
            start.alias("start"),
            (start + 10).alias("end"),
        )
    )
    config = pii.TrainingConfig(max_documents=150, max_excerpts=80, windows=4000)
    model, repartitioned_model = (
        pii.train_tagger(df, labels, ["badge"], config)
        for df in (docs, docs.repartition(3))
    )
    assert all(
        np.array_equal(model.weights[name], repartitioned_model.weights[name])
        for name in model.weights
    )
    assert list(tagged_spans(model, ["In the rest ID/98765/X is on the line"])) == [
        (0, "badge", 12, 22)
    ]


def test_sample_corpus_preserves_base_spans_and_adds_spans_only_to_texts_with_numbers(
    spark, sample_dir, sample_rows
):
    texts = {doc_id: text for doc_id, text, *_ in sample_rows}
    report = plans.tag_personal_data(spark, sample_dir).collect()
    assert len(report) == len(texts) and any(row.n_added for row in report)
    for row in report:
        *expected_summary, base_spans = expected_base_report(
            row.doc_id, texts[row.doc_id]
        )
        assert list(row[:6]) == expected_summary and row.spans.startswith(base_spans)
        assert row.n_added == 0 or re.search("[0-9]{4}", texts[row.doc_id])
