"""Conversions between Arrow columns and NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long lists as one row per list."""
    return to_numpy(pc.list_flatten(vectors)).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """One list per row; a row of NaN, which marks a missing vector, becomes null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=pa.array(np.isnan(matrix).any(axis=1))
    )


def from_matrices(matrices: list[np.ndarray]) -> pa.ListArray:
    """Per row, the list of that row's vector in each matrix."""
    n_rows = len(matrices[0])
    n_matrices = len(matrices)
    stacked = pa.concat_arrays([from_matrix(matrix) for matrix in matrices])
    interleaved = stacked.take(
        np.arange(n_rows * n_matrices).reshape(n_matrices, n_rows).T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_matrices, interleaved
    )


def flatten_with_row_indices(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All elements of a list column, and for each the row that it is in. Null lists are empty."""
    sizes = to_numpy(pc.list_value_length(lists).fill_null(0))
    return np.repeat(np.arange(len(lists)), sizes), pc.list_flatten(lists)


def downcast_indices(positions: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 up, in the smallest type that holds them all."""
    return positions.astype(np.min_scalar_type(positions.max(initial=0)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches begins, and where the last ends."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges (start, length), end to end."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def split_by_cost(costs: np.ndarray, budget: int) -> list[slice]:
    """Consecutive ranges of positions that each cost about ``budget``, or one position if that costs more."""
    starts = run_starts(lengths_to_offsets(costs)[:-1] // budget).tolist()
    return list(map(slice, starts, [*starts[1:], len(costs)]))


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal values begins."""
    begins = np.ones(len(values), dtype=bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Each value's position, from 0, within its run of equal values."""
    starts = run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """For each row, the number of rows before it that are identical."""
    rows = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    order = np.argsort(rows, kind="stable")
    copies = np.empty(len(rows), dtype=np.int64)
    copies[order] = positions_in_runs(rows[order])
    return copies


def is_run_start(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """For each row, whether its ``keys`` differ from those of the row before."""
    begins = np.arange(len(rows)) == 0
    for values in (rows[key].to_numpy() for key in keys):
        begins[1:] |= values[1:] != values[:-1]
    return begins


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by ``keys``, in batches of about ``min_rows`` or more that never part equal keys."""
    held = []
    for batch in filter(len, batches):
        held.append(batch)
        if sum(map(len, held)) >= min_rows:
            rows = pa.concat_batches(held)
            last_run = int(np.flatnonzero(is_run_start(rows, keys))[-1])
            held = [rows[last_run:]]
            if last_run:
                yield rows[:last_run]
    if held:
        yield pa.concat_batches(held)
