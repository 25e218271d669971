"""NumPy views of Arrow string columns for vectorized document processing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tastemill.functions.arrays import lengths_to_offsets, split_by_cost

# Bytes of text a task processes at a time. The index arrays use tens of times as much memory.
SLICE_BYTES = 2 << 20


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for each byte value in ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_lookup_table(b" \t\n\v\f\r")
IS_ASCII_LETTER = byte_lookup_table(
    bytes(byte for byte in range(128) if chr(byte).isalpha())
)
# Second-to-last UTF-8 byte of the non-ASCII whitespace characters.
IS_IN_WIDE_SPACE = byte_lookup_table(b"\x80\x81\x9a\xc2")


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``values`` split at ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


def slice_ranges(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row ranges of about ``target_bytes`` each, without splitting any text."""
    return split_by_cost(np.diff(to_utf8_buffer(texts)[1]), target_bytes)


def iter_text_slices(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in ``batches`` in slices of about ``target_bytes``, replacing nulls with empty strings."""
    for texts in batches:
        for row_range in slice_ranges(texts, target_bytes):
            yield texts[row_range].fill_null("")


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def pretoken_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return pre-token offsets: before a space or newline that ends a word, and between a letter and ',' or '.'.

    Tokenizers that first split text into words and punctuation never form a token across these boundaries.
    """
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    space_indices = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_bytes = data[space_indices - 1]
    follows_space = IS_SPACE[prev_bytes] | (
        (prev_bytes > 127) & IS_IN_WIDE_SPACE[data.take(space_indices - 2, mode="clip")]
    )
    is_boundary[space_indices] = ~follows_space
    punctuation_indices = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation_indices] = IS_ASCII_LETTER[data[punctuation_indices - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
