"""Tests for secret scanning. All keys and passwords here are fake."""

import base64
import hashlib
import random
import re
import string

import pytest

from tastemill.llm import plans, secret_scan, spans
from tastemill.llm.tokenizing import Vocabulary, vocabulary_path
from tests.llm.samples import as_multiset, make_documents, generate_prose
from tests.support import collect_sorted_tuples

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def efficiency():
    return secret_scan.EfficiencyTest(
        Vocabulary.read(vocabulary_path(plans.SECRET_VOCABULARY))
    )


def expected_base_report(doc_id, text):
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text or "", re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [
            m.span()
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 18
        ],
        "hex": [
            m.span() for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16
        ],
    }
    sorted_spans = sorted(
        ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
        key=lambda span: span[1],
    )
    serialized = ",".join("{}:{}:{}".format(*span) for span in sorted_spans)
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def drop_random_spans(report_df):
    return [
        (*row[:5], ",".join(s for s in row.spans.split(",") if "random" not in s))
        for row in report_df.collect()
    ]


def detect_random_strings(spark, efficiency, texts):
    findings = secret_scan.find_secrets(
        make_documents(spark, list(enumerate(texts))), efficiency
    ).collect()
    return {
        texts[row.doc_id][span.start : span.end]
        for row in findings
        for span in row.spans
        if span.kind == "random"
    }


def test_scan_matches_reference_on_edge_cases(spark, folder, rows):
    expected = [expected_base_report(*row[:2]) for row in rows]
    assert as_multiset(
        drop_random_spans(plans.scan_secrets(spark, folder))
    ) == as_multiset(expected)


def test_base_rules_match_reference_regexes(spark, efficiency):
    rng = random.Random(0)
    fragments = [
        "Token",
        "PASSWD",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABC1234",
        "0123abcd",
        " ",
        "😀",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, [1] * 5 + [3, 1, 1, 2, 4, 4, 1, 1], k=40)))
        for n in range(500)
    ]
    expected = [expected_base_report(*row) for row in rows]
    assert all(any(row[count_index] for row in expected) for count_index in (1, 2, 3))
    findings_df = secret_scan.find_secrets(make_documents(spark, rows), efficiency)
    assert (
        sorted(drop_random_spans(spans.report(findings_df, secret_scan.BASE_KINDS)))
        == expected
    )


def test_detects_random_keys_at_any_offset(spark, efficiency):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=20 + n % 40))
        for n in range(200)
    ]
    keys += [base64.b64encode(rng.randbytes(30)).decode() for _ in range(100)]
    texts = [f"é😀 {generate_prose(key, 20)} ({key}) and so on" for key in keys[1:]] + [
        f"{generate_prose(0, 50_000)} {keys[0]}"
    ]
    detected = detect_random_strings(spark, efficiency, texts)
    assert (
        keys[0] in detected
        and detected <= set(keys)
        and len(detected) >= 0.97 * len(keys)
    )


def test_digests_identifiers_and_long_words_are_not_flagged_as_random(
    spark, efficiency
):
    digest = hashlib.sha256(b"public")
    encoded = base64.b64encode(digest.digest()).decode()
    texts = [
        f"commit {hashlib.sha1(b'public').hexdigest()} and {hashlib.md5(b'public').hexdigest().upper()}",
        f"https://example.org/project/blob/{digest.hexdigest()}/readme",
        f'integrity="sha256-{encoded}" h1:{encoded} data:image/png;base64,{encoded}',
        "request-123e4567-e89b-12d3-a456-426614174000 01ARZ3NDEKTSV4RRFFQ69G5FAV 31415926535897932384626433",
        "AbstractSingletonProxyFactoryBean MAX_QZX_XKCD_PKT_BUFSZ usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtsgesellschaft internationalizations "
        + "-" * 60
        + " "
        + "z" * 5000,
    ]
    assert detect_random_strings(spark, efficiency, texts) == set()


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, efficiency):
    docs = make_documents(
        spark,
        [
            (1, 'é token = "00ff00ff00ff00ff00" b AKIAEXAMPLEEXAMPLE c'),
            (2, None),
            (3, "plain"),
        ],
    )
    masked_df = secret_scan.mask_secrets(docs, efficiency)
    assert masked_df.columns == docs.columns
    assert collect_sorted_tuples(masked_df.select("doc_id", "text")) == [
        (1, 'é [assign]" b [access] c'),
        (2, None),
        (3, "plain"),
    ]


def test_scan_matches_reference_on_sample_corpus_without_false_positives(
    spark, sample_dir, sample_rows
):
    assert collect_sorted_tuples(plans.scan_secrets(spark, sample_dir)) == sorted(
        (*expected_base_report(*row[:2]), 0) for row in sample_rows
    )
