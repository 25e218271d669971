"""Approximate top-k dot product search over per-centroid candidate shortlists instead of all targets."""

from collections.abc import Iterator

import numpy as np

from tastemill.functions.selection import (
    SCORES_PER_BATCH,
    TopKResult,
    top_k_dot_products,
)

# Initial shortlist size: this many candidates per requested result, and at least this fraction of all targets.
FIRST_TARGETS_PER_WINNER, FIRST_SHARE = 16, 1 / 32
# A shortlist is large enough for a query if at most this fraction of the top k comes from its second half.
LATE_SHARE = 0.1


def shortlist_top_k(
    queries: np.ndarray,
    targets: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray],
    k: int,
    centroids: np.ndarray,
) -> Iterator[TopKResult]:
    """Yield each query's top ``k`` targets from the shortlist of its nearest centroid.

    ``centroids`` must be unit vectors, and ``excluded`` lists the (query, target) index pairs to skip.
    A query's top results should be concentrated near the front of its shortlist. If they are not, for
    example because its best targets are excluded, the shortlist doubles, up to all targets if needed.
    Queries further from their centroid start with larger shortlists: at cosine similarity c, at least
    the fraction 1 / c - 1 of the targets, which means a full scan at 60 degrees or more.
    """
    cosines = (
        queries
        @ centroids.T
        / np.maximum(
            np.linalg.norm(queries, axis=1, keepdims=True), np.finfo(float).tiny
        )
    )
    nearest = cosines.argmax(axis=1)
    min_sizes = (1 / cosines.max(axis=1).clip(0.5) - 1) * len(targets)
    for cluster in np.unique(nearest):
        centroid_scores = targets @ centroids[cluster]
        pending = np.flatnonzero(nearest == cluster)
        cluster_exclusions = np.flatnonzero(nearest[excluded[0]] == cluster)
        size = max(FIRST_TARGETS_PER_WINNER * k, int(FIRST_SHARE * len(targets)))
        while len(pending):
            while size < min_sizes[pending].min():
                size *= 2
            size = min(size, len(targets))
            order = np.argpartition(-centroid_scores, [size // 2, size - 1])
            in_first_half = np.zeros(len(targets), dtype=bool)
            in_first_half[order[: size // 2]] = True
            eligible = pending[min_sizes[pending] <= size]
            top_k = _top_k_in_subset(
                queries,
                eligible,
                targets,
                np.sort(order[:size]),
                [indices[cluster_exclusions] for indices in excluded],
                k,
            )
            query_idx, _, target_idx, _ = top_k
            n_found, n_first_half = (
                np.bincount(query_idx, weights, len(queries))
                for weights in (None, in_first_half[target_idx])
            )
            is_done = ((n_found == k) & (k - n_first_half <= LATE_SHARE * k)) | (
                size == len(targets)
            )
            yield tuple(values[is_done[query_idx]] for values in top_k)
            pending = pending[~is_done[pending]]
            size = 2 * size


def _top_k_in_subset(
    queries: np.ndarray,
    query_subset: np.ndarray,
    targets: np.ndarray,
    target_subset: np.ndarray,
    excluded: list[np.ndarray],
    k: int,
) -> TopKResult:
    """Run an exact top-k search on subsets of the queries and targets, both given as ascending indices."""
    shortlist = targets[target_subset]
    batch_size = max(8, SCORES_PER_BATCH // len(target_subset))
    results = []
    in_shortlist = np.isin(excluded[1], target_subset, kind="table")
    excluded_rows = excluded[0][in_shortlist]
    excluded_columns = np.searchsorted(target_subset, excluded[1][in_shortlist])
    for batch in np.split(
        query_subset, range(batch_size, len(query_subset), batch_size)
    ):
        is_excluded = np.zeros((len(batch), len(target_subset)), dtype=bool)
        in_batch = np.isin(excluded_rows, batch, kind="table")
        is_excluded[
            np.searchsorted(batch, excluded_rows[in_batch]), excluded_columns[in_batch]
        ] = True
        query_idx, ranks, target_idx, scores = top_k_dot_products(
            queries[batch], shortlist, is_excluded, k
        )
        results.append((batch[query_idx], ranks, target_subset[target_idx], scores))
    return tuple(map(np.concatenate, zip(*results)))
