"""Keyed pseudorandom permutations that any task can evaluate at any index, without a lookup table or a sort."""

import numpy as np

FEISTEL_ROUNDS = 8
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


def permute(
    indices: np.ndarray, sizes: np.ndarray | int, keys: np.ndarray | int
) -> np.ndarray:
    """Map each index through the permutation of range(size) defined by a 64-bit key.

    A balanced Feistel network permutes the smallest domain of 4**k values that covers range(size).
    Out-of-range results are passed through the network again (cycle-walking; Black and Rogaway,
    2002), which takes at most four iterations on average. ``sizes`` and ``keys`` may differ per index.
    """
    values, sizes, keys = (
        array.astype(np.uint64)
        for array in np.broadcast_arrays(
            indices, sizes, np.asarray(keys, dtype=np.int64)
        )
    )
    if (values >= sizes).any():
        raise ValueError("an index lies outside its permutation")
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    keys = _mix_bits(keys)
    pending = np.arange(len(values))
    while len(pending):
        values[pending] = _feistel(values[pending], half_bits[pending], keys[pending])
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _feistel(values: np.ndarray, half_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    mask = (1 << half_bits) - 1
    left, right = values >> half_bits, values & mask
    for _ in range(FEISTEL_ROUNDS):
        keys = keys + GOLDEN_GAMMA
        left, right = right, left ^ (_mix_bits(right ^ keys) & mask)
    return (left << half_bits) | right


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)
