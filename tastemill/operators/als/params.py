"""Hyperparameters for ALS training."""

import math
from dataclasses import dataclass
from typing import NamedTuple

SEED = 42
# Prefix of the boolean columns that flag a cell's subset membership. The suffix is the subset index.
SUBSET_PREFIX = "in_subset_"


@dataclass(frozen=True)
class AlsParams:
    rank: int = 8
    reg_param: float = 0.1
    max_iter: int = 10

    def __post_init__(self):
        if self.rank < 1 or self.max_iter < 1 or not 0 < self.reg_param < math.inf:
            raise ValueError(f"rank, reg_param and max_iter must be positive: {self}")

    def as_row(self) -> dict:
        return {
            "model_rank": self.rank,
            "reg_param": self.reg_param,
            "max_iter": self.max_iter,
        }


class Track(NamedTuple):
    """A single training run. Models that differ only in ``max_iter`` are snapshots of the same run."""

    rank: int
    reg_param: float
    subset: int
