import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tastemill.llm import plans, token_counts
from tastemill.llm.token_counts import (
    COUNT_BITS,
    SCALE,
    Unigrams,
    count_tokens,
    load_piece_log_probs,
    terminal_costs,
)
from tastemill.llm.tokenizing import vocabulary_path
from tests.llm.samples import as_multiset, make_documents, generate_prose
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def log_probs():
    return load_piece_log_probs(vocabulary_path(plans.COUNTING_VOCABULARY))


def make_viterbi_scorer(log_probs):
    """Return a function that computes (n_tokens, log_prob) for a full text with the standard Viterbi recurrence."""
    costs = {
        piece.encode(): round(-SCALE * log_prob)
        for piece, log_prob in log_probs.items()
    }
    byte_fallback_cost = round(
        -SCALE * (min(log_probs.values()) - token_counts.BYTE_PENALTY)
    )
    costs = {bytes([byte]): byte_fallback_cost for byte in range(256)} | costs

    def score_text(text):
        data, best = text.encode(), [(0, 0)]
        for end in range(1, len(data) + 1):
            starts = [
                start
                for start in range(max(0, end - 20), end)
                if data[start:end] in costs
            ]
            best.append(
                min(
                    (best[start][0] + costs[data[start:end]], best[start][1] + 1)
                    for start in starts
                )
            )
        return best[-1][1], -best[-1][0] / SCALE

    return score_text


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.5]),
        min_size=1,
    ),
    st.lists(st.text("abéc", max_size=12), max_size=30),
)
def test_prefix_sharing_preserves_scores(log_probs, words):
    costs = terminal_costs(pa.array(words, pa.string()), Unigrams.of(log_probs))
    actual = [
        (cost % (1 << COUNT_BITS), -(cost >> COUNT_BITS) / SCALE)
        for cost in costs.tolist()
    ]
    assert actual == list(map(make_viterbi_scorer(log_probs), words))


def test_counts_match_full_text_viterbi_on_edge_cases(spark, folder, rows, log_probs):
    score_text = make_viterbi_scorer(log_probs)
    expected = [
        (doc_id, *score_text(f" {text}" if text else "")) for doc_id, text, *_ in rows
    ]
    assert as_multiset(
        plans.count_unigram_tokens(spark, folder).drop("n_pretokens").collect()
    ) == as_multiset(expected)


def test_long_pretoken_is_segmented_as_a_whole(spark, log_probs):
    texts = [
        "information" * 1000,
        "漢字かな" * 900,
        "\U00010330" * 20_000,
        *("x" * n for n in (4095, 4096, 4097)),
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    model = Unigrams.of(log_probs)
    score_text = make_viterbi_scorer(log_probs)
    expected = [(n, 1, *score_text(f" {text}")) for n, text in enumerate(texts)]
    assert expected[2][2] > 1 << COUNT_BITS
    assert collect_sorted_tuples(count_tokens(docs, model)) == expected
    expected_pretokens = [(f" {text}", 1, row[2]) for text, row in zip(texts, expected)]
    assert as_multiset(
        token_counts.count_pretokens(docs, model).collect()
    ) == as_multiset(expected_pretokens)


def test_cost_does_not_overflow_on_multi_megabyte_pretoken():
    n_bytes = 4_000_000
    surprisals, n_tokens = token_counts.best_paths(
        pa.array(["b" * n_bytes, "aa"]), Unigrams.of({"a": -30.0})
    )
    assert surprisals.tolist() == [
        40 * n_bytes * SCALE,
        60 * SCALE,
    ] and n_tokens.tolist() == [n_bytes, 2]


def test_distinct_pretoken_counts_sum_to_document_totals(docs, log_probs):
    model = Unigrams.of(log_probs)
    pretokens = token_counts.count_pretokens(docs, model).toPandas()
    doc_counts = count_tokens(docs, model).toPandas()
    assert (
        pretokens.pretoken.is_unique
        and pretokens.occurrences.sum() == doc_counts.n_pretokens.sum()
    )
    assert pretokens.occurrences @ pretokens.n_tokens == doc_counts.n_tokens.sum()
    assert token_counts.count_pretokens(docs.limit(0), model).isEmpty()


def test_counts_match_huggingface_unigram_tokenizer(spark, log_probs):
    reference_tokenizer = Tokenizer(
        models.Unigram([("<unk>", -99.0), *log_probs.items()], unk_id=0)
    )
    texts = [
        generate_prose(n, 200, line_words=200) + " Überraschung, déjà vu:  1234 miles."
        for n in range(20)
    ]
    counts_df = count_tokens(
        make_documents(spark, list(enumerate(texts))), Unigrams.of(log_probs)
    )
    expected = [
        (n, len(reference_tokenizer.encode(f" {text}"))) for n, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(counts_df.select("doc_id", "n_tokens")) == expected
