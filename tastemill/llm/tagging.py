"""Sliding-window tagger inference for texts of any length.

Each text is split into fixed-size segments (cores), each decoded with a context margin on both sides.
If either of two adjacent windows predicts a span at their shared boundary, they are chained: the
emission scores of the chain's cores are concatenated and decoded again as one sequence. Every span
thus comes from a single Viterbi path, so boundaries cause no duplicate, truncated or conflicting spans.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tastemill.functions.arrays import lengths_to_offsets, expand_ranges
from tastemill.llm.spans import SpanMatch
from tastemill.llm.tagger import PADDING, Tagger, encode_symbols

CORE, MARGIN = 320, 32
# Windows per inference batch, sized so that each time step's arrays fit in the CPU cache.
BATCH_WINDOWS = 512


def tagged_spans(tagger: Tagger, texts: Sequence[str]) -> Iterator[SpanMatch]:
    """Yield the spans ``tagger`` predicts for each text. Predictions are independent of the other texts."""
    lengths = np.fromiter(map(len, texts), np.int64)
    if not lengths.any():
        return
    n_windows = -(-lengths // CORE)
    row_indices = np.repeat(np.arange(len(texts)), n_windows)
    core_starts = expand_ranges(np.zeros_like(n_windows), n_windows) * CORE

    padded_lengths = n_windows * CORE + MARGIN
    is_text = np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([lengths, padded_lengths - lengths]).ravel(),
    )
    padded = np.full(MARGIN + len(is_text), PADDING, dtype=np.uint8)
    padded[MARGIN:][is_text] = encode_symbols("".join(texts))
    windows = sliding_window_view(padded, CORE + 2 * MARGIN)[
        lengths_to_offsets(padded_lengths)[row_indices] + core_starts
    ]

    decoded = np.concatenate(
        [tagger.decode(scores).T for scores in _emissions(tagger, windows)]
    )
    core_tags = decoded[:, MARGIN:-MARGIN].copy()
    has_boundary_span = decoded[:-1, -MARGIN - 1 : 1 - MARGIN].any(axis=1) | decoded[
        1:, MARGIN - 1 : MARGIN + 1
    ].any(axis=1)
    for chains in _iter_window_chains(
        has_boundary_span & (row_indices[1:] == row_indices[:-1])
    ):
        core_tags[chains.ravel()] = _decode_chains(tagger, windows, chains)
    core_tags[windows[:, MARGIN:-MARGIN] == PADDING] = 0

    window_ids, offsets = np.nonzero(core_tags)
    yield from _tags_to_spans(
        tagger.kinds,
        row_indices[window_ids],
        core_starts[window_ids] + offsets,
        core_tags[window_ids, offsets].astype(np.int64),
    )


def _emissions(tagger: Tagger, windows: np.ndarray) -> Iterator[np.ndarray]:
    for batch in np.array_split(windows, -(-len(windows) // BATCH_WINDOWS)):
        yield tagger.emissions(np.ascontiguousarray(batch.T))


def _iter_window_chains(is_linked_to_next: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a matrix of window indices, one row per chain, for each chain length greater than 1."""
    offsets = np.flatnonzero(np.concatenate([[True], ~is_linked_to_next, [True]]))
    sizes = np.diff(offsets)
    for size in np.unique(sizes[sizes > 1]):
        yield offsets[:-1][sizes == size, None] + np.arange(size)


def _decode_chains(
    tagger: Tagger, windows: np.ndarray, chains: np.ndarray
) -> np.ndarray:
    core_scores = np.concatenate(
        [
            scores[MARGIN:-MARGIN]
            for scores in _emissions(tagger, windows[chains.ravel()])
        ],
        axis=2,
    )
    chain_scores = np.moveaxis(
        core_scores.reshape(CORE, -1, *chains.shape), 3, 0
    ).reshape(-1, core_scores.shape[1], len(chains))
    return tagger.decode(chain_scores).T.reshape(-1, CORE)


def _tags_to_spans(
    kinds: Sequence[str],
    row_indices: np.ndarray,
    positions: np.ndarray,
    tags: np.ndarray,
) -> Iterator[SpanMatch]:
    """Group BIO-tagged characters into spans. Inputs must be sorted by row and position."""
    kind_ids = (tags - 1) // 2
    is_span_start = (tags % 2 == 1) | (np.arange(len(tags)) == 0)
    is_span_start[1:] |= (
        (np.diff(row_indices) != 0)
        | (np.diff(positions) != 1)
        | (np.diff(kind_ids) != 0)
    )
    starts = np.flatnonzero(is_span_start)
    for start, length in zip(starts, np.diff(starts, append=len(tags)), strict=True):
        yield int(row_indices[start]), kinds[kind_ids[start]], int(
            positions[start]
        ), int(positions[start] + length)
