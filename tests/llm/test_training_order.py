import os
import zlib
from collections import Counter

import numpy as np
import pytest

from tastemill.llm import training_order
from tastemill.llm.packing import Layout
from tastemill.llm.permutation import permute
from tastemill.llm.tokenizing import Vocabulary, vocabulary_path
from tastemill.llm.training_order import read_manifest, read_sequences, write_shards
from tests.llm.samples import make_documents, load_reference_encoder
from tests.support import SimulatedCrash

LAYOUT = Layout(end_id=50256, length=128, id_bytes=2)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, -5)) == list(range(size))


def test_permute_is_key_dependent_uniform_and_supports_large_domains():
    perm_a, perm_b = (permute(np.arange(10_000), 10_000, key) for key in (0, 1))
    assert (perm_a == perm_b).sum() < 10 and abs(
        np.corrcoef(perm_a[1:], perm_a[:-1])[0, 1]
    ) < 0.05
    assert (
        np.bincount(permute(np.zeros(7000, dtype=int), 7, np.arange(7000))).min() > 850
    )
    large_indices = permute(np.arange(1000), 10**15, 3)
    assert len(set(large_indices)) == 1000 and 9 * 10**14 < large_indices.max() < 10**15
    with pytest.raises(ValueError):
        permute(np.array([5]), 5, 0)


def test_shards_contain_each_document_once_and_can_be_read_from_any_slot(
    docs, rows, vocabulary, tmp_path
):
    path = str(tmp_path / "my shards")
    index = (
        write_shards(docs, vocabulary, LAYOUT, path, key=9, shard_sequences=100)
        .orderBy("slot")
        .collect()
    )
    manifest = read_manifest(path)
    sequences = list(read_sequences(path))
    sequence_ids = np.array([entry.sequence_id for entry in index])
    assert (
        [entry.slot for entry in index]
        == permute(sequence_ids, len(index), 9).tolist()
        == list(range(len(sequences)))
    )
    assert [entry.ids_crc32 for entry in index] == list(map(zlib.crc32, sequences))
    assert [(entry.shard, entry.byte_offset // 256) for entry in index] == [
        divmod(n, 100) for n in range(len(index))
    ]
    shard_sizes = [
        os.path.getsize(f"{path}/shard-{shard:06d}.bin")
        for shard in range(manifest.n_shards)
    ]
    assert len(shard_sizes) > 3 and set(shard_sizes[:-1]) == {100 * 256}

    token_stream = np.concatenate(
        [sequences[slot] for slot in np.argsort(sequence_ids)]
    )
    assert (token_stream[manifest.n_tokens :] == LAYOUT.end_id).all()
    doc_ends = np.flatnonzero(token_stream[: manifest.n_tokens] == LAYOUT.end_id)
    actual = Counter(
        tuple(ids[:-1]) for ids in np.split(token_stream, doc_ends + 1)[:-1]
    )
    reference_encoder = load_reference_encoder("byte_bpe_50k.tiktoken")
    assert actual == Counter(tuple(reference_encoder(text)) for _, text, *_ in rows)
    assert {doc_id for entry in index for doc_id in entry.doc_ids} == {
        row[0] for row in rows
    }
    for slot in (1, 100, 257, len(sequences), 10**6):
        assert np.array_equal(list(read_sequences(path, slot)), sequences[slot:])


def test_write_resumes_after_crash_and_rejects_different_input(
    docs, vocabulary, output, monkeypatch
):
    original_write_range = training_order._write_range
    range_starts = []

    def crash_once(pieces, shards, *args):
        range_starts.append(shards.start)
        if len(range_starts) == 2:
            raise SimulatedCrash
        return original_write_range(pieces, shards, *args)

    monkeypatch.setattr(training_order, "_write_range", crash_once)
    with pytest.raises(SimulatedCrash):
        write_shards(docs, vocabulary, LAYOUT, output, shard_sequences=100)
    index_df = write_shards(docs, vocabulary, LAYOUT, output, shard_sequences=100)
    assert range_starts[0] == 0 and range_starts[1:] == [range_starts[1]] * 2
    checksums = [entry.ids_crc32 for entry in index_df.orderBy("slot").collect()]
    assert checksums == list(map(zlib.crc32, read_sequences(output)))
    with pytest.raises(FileExistsError):
        write_shards(
            docs.filter("doc_id != 3"), vocabulary, LAYOUT, output, shard_sequences=100
        )
    with pytest.raises(FileExistsError):
        write_shards(docs, vocabulary, LAYOUT, f"{output}/index")


def test_large_document_is_not_copied_into_every_chunk(spark, vocabulary, output):
    index_df = write_shards(
        make_documents(spark, [(1, " a" * 1_279_999)]), vocabulary, LAYOUT, output
    )
    assert index_df.filter("n_tokens = 128").count() == index_df.count() == 10_000
