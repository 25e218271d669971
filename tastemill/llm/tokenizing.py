"""Load tokenizers from vocabulary files and encode documents in batches.

The file is read on the driver and serialized with the tasks, so executors do not need a local copy.
"""

import base64
import os
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from tastemill.functions.arrays import lengths_to_offsets, to_numpy
from tastemill.llm.buffers import to_binary_array, pretoken_bounds, to_utf8_buffer

# Pre-tokenization regex, applied before the BPE merges of a byte-level rank file.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer whitespace runs are encoded in chunks of this length, since tiktoken fails on a million-character run.
MAX_SPACE_RUN = 100_000
# Limits on an encoder's token id cache: the number of distinct pre-tokens and their total size in bytes.
MAX_REMEMBERED = 1 << 20
MAX_REMEMBERED_BYTES = 16 << 20
# Batch size for calls to the tokenizers library, and the Unicode noncharacter that separates the words.
WORDS_PER_CALL, SEPARATOR = 256, "\uffff"

# Maps texts to their concatenated token ids and the token count of each text.
Encode = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A tiktoken rank file (*.tiktoken) or a Hugging Face tokenizers file (*.json).

    ``by_word`` indicates that the tokenizer splits text into words and punctuation first, so each
    distinct word only needs to be encoded once. Disable it for tokenizers that merge across words or
    add a prefix to their input.
    """

    content: bytes = field(repr=False)
    is_rank_file: bool
    by_word: bool = True

    @classmethod
    def read(cls, path: str, by_word: bool = True) -> "Vocabulary":
        return cls(Path(path).read_bytes(), path.endswith(".tiktoken"), by_word)

    def load(self) -> Encode:
        """Return a function that encodes texts as token ids without adding special tokens."""
        return (
            _rank_encoder(self.content)
            if self.is_rank_file
            else _library_encoder(self.content, self.by_word)
        )


class DocumentEncoder:
    """Encodes texts as little-endian token ids of ``id_bytes`` bytes each, appending ``end_id`` to every text."""

    def __init__(self, vocabulary: Vocabulary, end_id: int, id_bytes: int):
        self._encode = vocabulary.load()
        self._by_word = vocabulary.by_word
        self._end = np.array([end_id], dtype=f"<u{id_bytes}")
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_bounds = to_utf8_buffer(texts)
        word_bounds = (
            pretoken_bounds(data, text_bounds)
            if self._by_word
            else np.unique(text_bounds)
        )
        encoded = to_binary_array(data, word_bounds).dictionary_encode()
        id_bytes, byte_bounds = to_utf8_buffer(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        bounds = (
            byte_bounds[np.searchsorted(word_bounds, text_bounds)] // self._end.itemsize
        )
        return to_binary_array(
            np.insert(id_bytes.view(self._end.dtype), bounds[1:], self._end),
            bounds + np.arange(len(bounds)),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, encoding and caching any cache misses."""
        if (
            len(self._words) > MAX_REMEMBERED
            or self._words.nbytes > MAX_REMEMBERED_BYTES
        ):
            self._forget()
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[to_numpy(matches.drop_null())] = np.flatnonzero(
            to_numpy(matches.is_valid())
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, lengths = self._encode(to_numpy(new_words.cast(pa.large_string())))
        if ids.max(initial=0) > np.iinfo(self._end.dtype).max:
            raise ValueError(
                f"the id {ids.max()} does not fit {self._end.itemsize} bytes"
            )
        new_ids = to_binary_array(
            ids.astype(self._end.dtype), lengths_to_offsets(lengths)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())


def _rank_encoder(content: bytes) -> Encode:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_text(text: str) -> list[int]:
        if len(text) <= MAX_SPACE_RUN:
            return encoding.encode_ordinary(text)
        split_points = (
            pos
            for run in re.finditer(r"\s+", text)
            for pos in range(*run.span(), MAX_SPACE_RUN)[1:]
        )
        chunks = (
            text[start:stop] for start, stop in pairwise([0, *split_points, len(text)])
        )
        return list(chain.from_iterable(map(encoding.encode_ordinary, chunks)))

    return lambda texts: _concat_token_ids(map(encode_text, texts))


def _library_encoder(content: bytes, by_word: bool) -> Encode:
    """Build a Hugging Face encoder. It splits on added tokens first, so words joined by one are encoded independently."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    base_tokenizer, separator_tokenizer = (
        tokenizers.Tokenizer.from_buffer(content) for _ in range(2)
    )
    for tokenizer in (base_tokenizer, separator_tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
    separator_tokenizer.add_special_tokens([SEPARATOR])
    separator_id = separator_tokenizer.token_to_id(SEPARATOR)

    def encode_batch(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        if by_word:
            (joined,) = separator_tokenizer.encode_batch_fast(
                [SEPARATOR.join(texts) + SEPARATOR], add_special_tokens=False
            )
            ids = np.array(joined.ids, dtype=np.uint32)
            if len(ends := np.flatnonzero(ids == separator_id)) == len(texts):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return _concat_token_ids(
            encoding.ids
            for encoding in base_tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        )

    def encode(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = zip(
            _concat_token_ids([]),
            *map(encode_batch, batched(texts, WORDS_PER_CALL)),
            strict=True,
        )
        return np.concatenate(ids), np.concatenate(lengths)

    return encode


def _concat_token_ids(encoded: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for token_ids in encoded:
        ids += token_ids
        lengths.append(len(token_ids))
    return np.array(ids, dtype=np.uint32), np.array(lengths, dtype=np.int64)
