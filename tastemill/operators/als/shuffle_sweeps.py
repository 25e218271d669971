"""ALS iterations implemented as joins and aggregations, for item factors too large to broadcast."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.als.params import SUBSET_PREFIX, Track
from tastemill.operators.fold_in import (
    OTHER_SIDE,
    moment_sums,
    aggregate_moments,
    solve_moments,
)
from tastemill.operators.joins import find_hot_keys
from tastemill.sources.scratch import materialize, release

States = list[tuple[Track, DataFrame]]


class ShuffleSweeps:
    """Runs ALS iterations by joining cells with factors.

    A track's state is a DataFrame of item vectors. Every half-iteration is materialized to scratch space.
    """

    def __init__(self, cells: DataFrame, start: DataFrame, background: float):
        self._cells = materialize(cells)
        self._start = materialize(start)
        self._background = background
        self._hot = {
            id_col: find_hot_keys(self._cells, join_key)
            for id_col, join_key in OTHER_SIDE.items()
        }

    def start(self, track: Track) -> DataFrame:
        return self._start.select(
            "item_id", F.slice("features", 1, track.rank).alias("features")
        )

    def advance(self, states: States) -> list[DataFrame]:
        item_factors = []
        for track, items in states:
            users = self._solve("user_id", track, items)
            item_factors.append(self._solve("item_id", track, users))
            release(users)
        return item_factors

    def discard(self, items: DataFrame) -> None:
        release(items)

    def users(self, states: States) -> DataFrame:
        return self._side_by_side(
            "user_id", [self._solve("user_id", track, items) for track, items in states]
        )

    def items(self, states: States) -> DataFrame:
        return self._side_by_side("item_id", [items for _, items in states])

    def close(self) -> None:
        release(self._cells)

    def _solve(self, id_col: str, track: Track, fixed_factors: DataFrame) -> DataFrame:
        cells = self._cells.filter(f"{SUBSET_PREFIX}{track.subset}").select(
            "user_id", "item_id", "count", "total"
        )
        moments = aggregate_moments(
            id_col, cells, fixed_factors, track.rank, self._hot[id_col]
        )
        if self._background:
            background_cells = fixed_factors.withColumns(
                {"count": F.lit(self._background), "total": F.lit(0.0)}
            )
            sums_without_count = F.slice("sums", 1, F.size("sums") - 1)
            background_moments = (
                background_cells.agg(moment_sums(track.rank).alias("sums"))
                .select(sums_without_count)
                .scalar()
            )
            moments = moments.withColumn("shared", background_moments).select(
                id_col,
                F.zip_with("moments", "shared", lambda x, y: x + F.zeroifnull(y)).alias(
                    "moments"
                ),
            )
        return materialize(
            solve_moments(moments, track.rank, track.reg_param).select(
                id_col, "features"
            )
        )

    def _side_by_side(self, id_col: str, factors: list[DataFrame]) -> DataFrame:
        all_factors = reduce(
            DataFrame.unionByName,
            (df.withColumn("model", F.lit(i)) for i, df in enumerate(factors)),
        )
        by_model = F.map_from_entries(
            F.collect_list(F.struct("model", "features"))
        ).alias("by_model")
        counts = self._cells.groupBy(id_col).agg(F.sum("n_ratings").alias("n_ratings"))
        vectors = F.array(*(F.col("by_model")[i] for i in range(len(factors)))).alias(
            "vectors"
        )
        return materialize(
            all_factors.groupBy(id_col)
            .agg(by_model)
            .join(counts, id_col)
            .select(id_col, "n_ratings", vectors)
        )
