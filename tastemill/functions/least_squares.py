"""Batched ridge regression for many small problems.

Each problem is represented by its *moments* (sufficient statistics): the upper triangle of the sum
of v v^T, the sum of rating * v, and the rating count. Here v is the fixed factor vector: the item's
when solving for a user, and vice versa. Moments are additive, so the solution does not depend on
how a user's or item's ratings are partitioned across tasks.
"""

import itertools
from typing import NamedTuple

import numpy as np

from tastemill.functions.arrays import (
    lengths_to_offsets,
    expand_ranges,
    downcast_indices,
    run_starts,
)

# Cells per matrix multiplication, sized to fit in the CPU cache. A single user or item may exceed this.
STACK_CELLS = 1 << 12
# Linear systems solved per batch, also sized to fit in the CPU cache.
SYSTEMS_PER_STEP = 1500


def upper_triangle_indices(rank: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(rank) for column in range(row, rank)]


def n_moments(rank: int) -> int:
    return rank * (rank + 1) // 2 + rank + 1


class StackedCells(NamedTuple):
    """Rating matrix cells, packed by ``stack_cells`` into a few bytes each for repeated moment computation.

    Owners (the users or items being solved for) with similar cell counts are padded to the same number
    of slots, so they share one batched matrix multiplication. For each slot, ``rows`` holds a 1-based
    vector index, ``target_codes`` holds an index into ``targets``, and each bitmask in ``subsets`` has
    one bit. ``scaled`` lists the slots that aggregate multiple ratings. ``edges`` holds the offsets of
    each stack's first owner, first slot and first scaled slot.
    """

    owners: np.ndarray
    counts: list[np.ndarray]
    rows: np.ndarray
    subsets: list[np.ndarray]
    targets: np.ndarray
    target_codes: np.ndarray
    scaled: np.ndarray
    scales: np.ndarray
    edges: np.ndarray

    def moments(self, vectors: np.ndarray, subset: int = 0) -> np.ndarray:
        """Compute one row of moments per entry in ``owners``, using only the cells in ``subset``."""
        rank = vectors.shape[1]
        # Row 0 is a zero vector, used for padding and for cells outside the subset.
        padded = np.zeros((len(vectors) + 1, rank + 1))
        padded[1:, :rank] = vectors
        rows = self.rows * np.unpackbits(self.subsets[subset], count=len(self.rows))
        products = np.empty((len(self.owners), rank, rank + 1))
        for (owner_start, slot_start, scaled_start), (
            owner_end,
            slot_end,
            scaled_end,
        ) in itertools.pairwise(self.edges.tolist()):
            stack = padded.take(rows[slot_start:slot_end], axis=0)
            if scaled_start < scaled_end:
                stack[self.scaled[scaled_start:scaled_end] - slot_start] *= self.scales[
                    scaled_start:scaled_end, None
                ]
            stack[:, rank] = self.targets.take(self.target_codes[slot_start:slot_end])
            stack = stack.reshape(owner_end - owner_start, -1, rank + 1)
            np.matmul(stack[:, :, :rank].mT, stack, out=products[owner_start:owner_end])
        terms = upper_triangle_indices(rank) + [(row, rank) for row in range(rank)]
        flat_indices = [row * (rank + 1) + column for row, column in terms]
        sums = products.reshape(-1, rank * (rank + 1)).take([*flat_indices, 0], axis=1)
        sums[:, -1] = self.counts[subset]
        return sums


def stack_cells(
    owners: np.ndarray,
    vector_indices: np.ndarray,
    counts: np.ndarray,
    rating_sums: np.ndarray,
    subsets: np.ndarray,
) -> StackedCells:
    """Pack cells, already grouped by owner, into padded stacks.

    Each cell refers to a fixed vector through ``vector_indices`` and aggregates ``counts`` ratings (at
    least one) that total ``rating_sums``. Each row of ``subsets`` is a boolean mask over the cells.
    """
    starts = run_starts(owners)
    sizes = np.diff(starts, append=len(owners))
    size_order = np.argsort(sizes, kind="stable")
    owner_counts = [
        np.add.reduceat(counts * mask, starts)[size_order] for mask in subsets
    ]
    starts, sizes = starts[size_order], sizes[size_order]

    stack_starts = run_starts(
        np.ceil(4 * np.log2(sizes)) + lengths_to_offsets(sizes)[:-1] // STACK_CELLS
    )
    edges = np.append(stack_starts, len(sizes))
    slot_offsets = lengths_to_offsets(np.repeat(sizes[edges[1:] - 1], np.diff(edges)))
    cell_indices = np.full(slot_offsets[-1], -1)
    cell_indices[expand_ranges(slot_offsets[:-1], sizes)] = expand_ranges(starts, sizes)

    is_filled = cell_indices >= 0
    scales = np.sqrt(counts[cell_indices])
    scaled_slots = np.flatnonzero((scales != 1) & is_filled)
    targets = rating_sums[cell_indices] / scales
    distinct_targets = np.unique(targets)
    return StackedCells(
        owners=owners[starts],
        counts=owner_counts,
        rows=downcast_indices(vector_indices[cell_indices].astype(np.int64) + 1),
        subsets=[np.packbits(mask[cell_indices] & is_filled) for mask in subsets],
        targets=distinct_targets,
        target_codes=downcast_indices(np.searchsorted(distinct_targets, targets)),
        scaled=scaled_slots,
        scales=scales[scaled_slots],
        edges=np.column_stack(
            [
                edges,
                slot_offsets[edges],
                np.searchsorted(scaled_slots, slot_offsets[edges]),
            ]
        ),
    )


def sum_moments(
    owners: np.ndarray, vectors: np.ndarray, counts: np.ndarray, rating_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct ``owners`` and their moments. Expects cells grouped by owner, one per ``vectors`` row."""
    stacks = stack_cells(
        owners,
        np.arange(len(owners)),
        counts,
        rating_sums,
        np.ones((1, len(owners)), dtype=bool),
    )
    order = np.argsort(stacks.owners)
    return stacks.owners[order], stacks.moments(vectors)[order]


def gram_moments(vectors: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of ``vectors`` as moments, with the right-hand side and rating count set to zero."""
    rank = vectors.shape[1]
    zero_filled = np.nan_to_num(vectors)
    return np.concatenate(
        [(zero_filled.T @ zero_filled)[np.triu_indices(rank)], np.zeros(rank + 1)]
    )


def solve(moments: np.ndarray, rank: int, reg_param: float) -> np.ndarray:
    """Solve each row for the x minimizing squared error + reg_param * count * |x|^2; NaN if it has no ratings."""
    solutions = np.full((len(moments), rank), np.nan)
    rated_rows = np.flatnonzero(moments[:, -1] > 0)
    for start in range(0, len(rated_rows), SYSTEMS_PER_STEP):
        batch_rows = rated_rows[start : start + SYSTEMS_PER_STEP]
        solutions[batch_rows] = _gaussian_eliminate(
            np.ascontiguousarray(moments[batch_rows].T), rank, reg_param
        ).T
    return solutions


def _gaussian_eliminate(moments: np.ndarray, rank: int, reg_param: float) -> np.ndarray:
    """Solve one system per column by in-place Gaussian elimination. They are positive definite and need no pivoting."""
    *rows, rhs, count = np.split(moments, np.cumsum([*range(rank, 0, -1), rank]))
    for index, row in enumerate(rows):
        row[:1] += reg_param * count
        factors = row[1:] / row[0]
        for offset, factor in enumerate(factors, 1):
            rows[index + offset] -= factor * row[offset:]
        rhs[index + 1 :] -= factors * rhs[index]
    for index in reversed(range(rank)):
        for term in rows[index][1:] * rhs[index + 1 :]:
            rhs[index] -= term
        rhs[index] /= rows[index][0]
    return rhs
