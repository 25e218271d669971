import numpy as np
import pytest

from tastemill.functions.least_squares import n_moments, sum_moments


@pytest.mark.parametrize("rank", [1, 5])
@pytest.mark.parametrize("sizes", [[], [1], [3, 1, 700, 4, 5, 6, 11, 2, 1]])
def test_moments_match_naive_sums_across_group_sizes(rank, sizes):
    rng = np.random.default_rng(rank)
    group_ids = np.repeat(3 * np.arange(len(sizes)), sizes)
    vectors = rng.normal(size=(len(group_ids), rank))
    totals = rng.normal(size=len(group_ids))
    counts = rng.integers(1, 9, len(group_ids)).astype(float)
    unique_ids, moments = sum_moments(group_ids, vectors, counts, totals)
    assert unique_ids.tolist() == sorted(set(group_ids)) and moments.shape == (
        len(sizes),
        n_moments(rank),
    )
    for mask, actual in zip(unique_ids[:, None] == group_ids, moments):
        gram_matrix = sum(
            count * np.outer(vector, vector)
            for count, vector in zip(counts[mask], vectors[mask])
        )
        expected = [
            *gram_matrix[np.triu_indices(rank)],
            *(totals[mask] @ vectors[mask]),
            counts[mask].sum(),
        ]
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)
