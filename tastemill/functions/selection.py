"""Exact top-k dot product search within one block of vectors."""

import numpy as np

from tastemill.functions.arrays import positions_in_runs

# Scores computed per batch, sized to fit in the CPU cache.
SCORES_PER_BATCH = 1 << 19

# Query index, 1-based rank, target index and score.
TopKResult = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def top_k_dot_products(
    queries: np.ndarray,
    targets: np.ndarray,
    is_excluded: np.ndarray,
    k: int,
    decimals: int | None = None,
) -> TopKResult:
    """Return the top ``k`` targets for each query by dot product.

    ``is_excluded`` masks the (query, target) pairs to skip. Scores are compared at ``decimals``
    decimal places if given, and ties go to the lower target index. Matrix multiplication is only
    used to select candidates, because its rounding error depends on a row's position in the block.
    Candidates are then rescored by summing left to right, so equal vectors always tie and scores
    match the Spark expression bit for bit.
    """
    n_targets, rank = targets.shape
    approx_scores = queries @ targets.T
    approx_scores[~queries.any(axis=1)] = -np.arange(n_targets)
    approx_scores[is_excluded] = -np.inf

    tolerance = (
        4
        * rank
        * np.finfo(float).eps
        * np.abs(queries).sum(axis=1)
        * np.abs(targets).max(initial=0)
    )
    if decimals is not None:
        tolerance += 10.0**-decimals
    cutoff = np.maximum(
        _kth_best_bound(approx_scores, k) - tolerance, np.finfo(float).min
    )
    query_idx, target_idx = np.divmod(
        np.flatnonzero(approx_scores >= cutoff[:, None]), max(n_targets, 1)
    )
    return exact_top_k(queries, targets, query_idx, target_idx, k, decimals)


def exact_top_k(
    queries: np.ndarray,
    targets: np.ndarray,
    query_idx: np.ndarray,
    target_idx: np.ndarray,
    k: int,
    decimals: int | None = None,
) -> TopKResult:
    """Return the top ``k`` per query among candidate (query, target) index pairs, which must be sorted ascending."""
    scores = np.zeros(len(query_idx))
    for terms in (queries[query_idx] * targets[target_idx]).T:
        scores += terms
    order = np.lexsort(
        (-scores if decimals is None else -np.rint(scores * 10.0**decimals), query_idx)
    )
    ranks = positions_in_runs(query_idx)
    top_idx = order[ranks < k]
    return (
        query_idx[top_idx],
        (ranks[ranks < k] + 1).astype(np.int32),
        target_idx[top_idx],
        scores[top_idx],
    )


def _kth_best_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th largest score: the k-th largest of its column-group maxima."""
    n_rows, n_columns = scores.shape
    if n_columns <= k:
        return np.full(n_rows, -np.inf)
    n_groups = min(n_columns, 8 * k)
    maxima = (
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    return np.partition(maxima, n_groups - k, axis=1)[:, n_groups - k]
