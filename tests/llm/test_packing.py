import base64
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import plans, tokenizing
from tastemill.llm.packing import Layout, assemble_sequences, tokenize_and_pack
from tastemill.llm.tokenizing import DocumentEncoder, Vocabulary, vocabulary_path
from tests.llm.samples import make_documents, load_reference_encoder
from tests.support import get_physical_plan

FRAGMENTS = [
    *"aZs1.,'! \n\r\té\u0301\xa0\x85\u2003\u3000\u1680\u205f\uffffΣß😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"]
)
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED", 40)
    vocabulary = Vocabulary.read(vocabulary_path(name))
    encoder = DocumentEncoder(vocabulary, 7, 2)
    reference_encoder = load_reference_encoder(name)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        encoded = [
            np.frombuffer(ids, "<u2").tolist()
            for ids in encoder(pa.array(texts, pa.string())).to_pylist()
        ]
        assert encoded == [[*reference_encoder(text), 7] for text in texts]

    assert_matches_reference()


def test_encodes_whitespace_run_exceeding_tiktoken_limit():
    encoder = DocumentEncoder(
        Vocabulary.read(vocabulary_path("byte_bpe_50k.tiktoken")), 7, 2
    )
    (ids,) = encoder(pa.array(["a" + " " * 1_200_001 + "b"])).to_pylist()
    first_id, space_id, last_id = load_reference_encoder("byte_bpe_50k.tiktoken")(
        "a  b"
    )
    assert np.frombuffer(ids, "<u2").tolist() == [
        first_id,
        *[space_id] * 1_200_000,
        last_id,
        7,
    ]


def assert_valid_packing(spark, folder, rows):
    reference_encoder = load_reference_encoder("word_bpe_49k.json")
    encodings_by_doc_id = defaultdict(list)
    for doc_id, text, *_ in rows:
        encodings_by_doc_id[doc_id].append(
            np.array([*reference_encoder(text), 1], "<u4")
        )
    pieces = sorted(
        plans.pack_documents(spark, folder).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    )

    position, token_counts = 0, Counter()
    for piece in pieces:
        assert (
            divmod(position, 2048) == (piece.sequence_id, piece.offset)
            and 0 < piece.length <= 2048 - piece.offset
        )
        assert position == piece.doc_offset + piece.start
        ids = next(
            ids
            for ids in encodings_by_doc_id[piece.doc_id]
            if len(ids) == piece.doc_tokens
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        position += piece.length
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: sum(map(len, encoded))
        for doc_id, encoded in encodings_by_doc_id.items()
    }


def test_packs_each_token_exactly_once_into_full_sequences(
    spark, folder, rows, strategy
):
    assert_valid_packing(spark, folder, rows)


def test_sample_corpus_packing_is_valid(spark, sample_dir, sample_rows):
    assert_valid_packing(spark, sample_dir, sample_rows)


def test_tokens_are_not_shuffled(spark, folder):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        plans.pack_documents(spark, folder)
    )


@pytest.mark.parametrize(("n_words", "last"), [(9, [7, 7, 7]), (10, [7, 7, 7, 7])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, last):
    layout = Layout(end_id=7, length=8, id_bytes=2)
    docs = make_documents(
        spark, [(1, " a" * (n_words - 2)), (2, None), (3, ""), (4, "")]
    ).coalesce(1)
    pieces = tokenize_and_pack(
        docs, Vocabulary.read(vocabulary_path("byte_bpe_50k.tiktoken")), layout
    )
    first, second = assemble_sequences(pieces, layout).orderBy("sequence_id").collect()
    assert first.n_tokens == 8 and [
        tuple(boundary) for boundary in first.boundaries
    ] == [(0, 8, 1, 0)]
    assert second.n_tokens == len(last) and [
        boundary.doc_id for boundary in second.boundaries
    ][-3:] == [2, 3, 4]
    assert np.frombuffer(second.ids, "<u2").tolist() == (
        last if len(last) == 4 else [7] * 8
    )


def test_rejects_token_ids_exceeding_byte_width():
    ranks = b"".join(
        base64.b64encode(bytes([byte])) + b" %d\n" % (70_000 + byte)
        for byte in range(256)
    )
    with pytest.raises(ValueError):
        DocumentEncoder(Vocabulary(ranks, is_rank_file=True), 0, 2)(pa.array(["a"]))
    with pytest.raises(ValueError):
        Layout(end_id=70_000, id_bytes=2)
