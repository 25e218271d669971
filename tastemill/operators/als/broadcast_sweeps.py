"""ALS iterations that avoid shuffling the ratings, for item factors small enough to broadcast.

The cells are partitioned by user once and cached as serialized blocks. In each iteration, a task
receives the item vectors, solves for the users in its partition and sums their contributions per item.
Only these partial sums are shuffled, and user vectors are emitted only after the last iteration.
Duplicate ratings from high-volume users are pre-aggregated, so the item count limit also bounds the
data per user in a task. The cache retains its lineage, so a lost block is recomputed from the input.
"""

import pickle
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tastemill import settings
from tastemill.functions.arrays import (
    from_matrices,
    downcast_indices,
    split_by_cost,
    run_starts,
    to_matrix,
    to_numpy,
    rebatch_by_key,
)
from tastemill.functions.least_squares import (
    StackedCells,
    gram_moments,
    n_moments,
    solve,
    stack_cells,
)
from tastemill.operators.als.params import SUBSET_PREFIX, Track
from tastemill.operators.frames import compute_task_count, round_up_to_full_waves
from tastemill.session import configured
from tastemill.sources.scratch import materialize

States = list[tuple[Track, np.ndarray]]

# Target cells per block, unless a single user has more. Large enough that most items have several cells.
BLOCK_CELLS = 1 << 18
# Approximate memory cost of a user's moments, measured in cells. Limits the number of users per block.
CELLS_PER_USER = 16
# Target Arrow batch size for sending blocks to a Python worker. Spark's default would send dozens at once.
BATCH_BYTES = 2 << 20
# Cells are fixed-width, so a row limit also bounds the batch size in bytes.
BATCH_CELLS = 10_000
BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# With any other limit, Spark recomputes the batch size after every row, which costs more than packing the row.
NO_BYTE_LIMIT = 2**31 - 1
# Every task emits partial sums for all items, so it should process at least this many ratings per item.
MIN_TASK_RATINGS_PER_ITEM = 20
# Minimum and maximum number of partial item sums per reduce task.
REDUCER_SUMS = (500_000, 4_000_000)


class Block(NamedTuple):
    """All cells for a set of users, grouped by user and by item. Both layouts use positional indices instead of ids."""

    user_ids: np.ndarray
    n_ratings: np.ndarray
    by_user: StackedCells
    by_item: StackedCells


class BroadcastSweeps:
    """Runs ALS iterations by broadcasting the item factors.

    A track's state is a matrix with one row per item, sorted by id. Items outside its subset are NaN.
    """

    def __init__(self, cells: DataFrame, start: pa.Table, background: float):
        self._spark = cells.sparkSession
        self._start = start.sort_by("item_id")
        self._background = background
        n_ratings = pc.sum(start["n_ratings"], min_count=0).as_py()
        task_rating_limits = (
            MIN_TASK_RATINGS_PER_ITEM * start.num_rows + 1,
            settings.TRAINING_TASK_RATINGS.get(self._spark),
        )
        self._n_tasks = round_up_to_full_waves(
            self._spark, compute_task_count(self._spark, n_ratings, *task_rating_limits)
        )
        item_ids = self._spark.sparkContext.broadcast(to_numpy(self._start["item_id"]))
        self._blocks = (
            cells.repartition(self._n_tasks, "user_id")
            .sortWithinPartitions("user_id")
            .mapInArrow(lambda batches: _pack(batches, item_ids.value), "block BINARY")
        )
        with self._batches_of(NO_BYTE_LIMIT):
            self._blocks.persist().count()

    def start(self, track: Track) -> np.ndarray:
        return to_matrix(
            pc.list_slice(self._start["features"], 0, track.rank), track.rank
        )

    def advance(self, states: States) -> list[np.ndarray]:
        tracks = [track for track, _ in states]
        background = self._background
        n_items = self._start.num_rows
        if not n_items:
            return [items for _, items in states]
        n_sums = (
            self._n_tasks * n_items * sum(n_moments(track.rank) for track in tracks)
        )
        n_shards = min(compute_task_count(self._spark, n_sums, *REDUCER_SUMS), n_items)
        broadcast_items = self._spark.sparkContext.broadcast(
            [items for _, items in states]
        )
        partial_sums = self._blocks.mapInArrow(
            lambda blocks: _sum_item_moments(
                blocks, list(zip(tracks, broadcast_items.value)), background, n_shards
            ),
            "shard INT, task INT, moments BINARY",
        )
        by_shard = partial_sums.repartitionById(n_shards, "shard")
        with self._batches_of(BATCH_BYTES):
            item_factors = by_shard.mapInArrow(
                lambda batches: _solve_items(batches, tracks),
                "shard INT, vectors BINARY",
            ).toArrow()
        broadcast_items.destroy()
        ranks = [track.rank for track in tracks]
        vectors = np.frombuffer(
            b"".join(item_factors.sort_by("shard")["vectors"].to_pylist())
        ).reshape(n_items, sum(ranks))
        return _split_columns(vectors, ranks)

    def discard(self, items: np.ndarray) -> None:
        """No-op: in-memory matrices use no scratch space."""

    def users(self, states: States) -> DataFrame:
        tracks = [track for track, _ in states]
        background = self._background
        broadcast_items = self._spark.sparkContext.broadcast(
            [items for _, items in states]
        )

        def compute_user_factors(
            blocks: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _unpack(blocks):
                user_factors = [
                    _solve_users(block, *state, background)
                    for state in zip(tracks, broadcast_items.value)
                ]
                columns = [block.user_ids, block.n_ratings, from_matrices(user_factors)]
                yield pa.record_batch(columns, ["user_id", "n_ratings", "vectors"])

        schema = "user_id BIGINT, n_ratings BIGINT, vectors ARRAY<ARRAY<DOUBLE>>"
        with self._batches_of(BATCH_BYTES):
            users = materialize(self._blocks.mapInArrow(compute_user_factors, schema))
        broadcast_items.destroy()
        return users

    def items(self, states: States) -> DataFrame:
        vectors = from_matrices([items for _, items in states])
        item_table = self._start.select(["item_id", "n_ratings"]).append_column(
            "vectors", vectors
        )
        return materialize(self._spark.createDataFrame(item_table.combine_chunks()))

    def close(self) -> None:
        self._blocks.unpersist()

    def _batches_of(self, max_bytes: int) -> AbstractContextManager:
        limits = {"spark.sql.execution.arrow.maxBytesPerBatch": max_bytes}
        if not 0 < int(self._spark.conf.get(BATCH_ROWS_SETTING)) <= BATCH_CELLS:
            limits[BATCH_ROWS_SETTING] = BATCH_CELLS
        return configured(self._spark, limits)


def _pack(
    batches: Iterable[pa.RecordBatch], item_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    known_items = pa.array(item_ids)
    for batch in rebatch_by_key(batches, ["user_id"], BLOCK_CELLS):
        starts = run_starts(to_numpy(batch["user_id"]))
        sizes = np.diff(starts, append=len(batch))
        for user_slice in split_by_cost(sizes + CELLS_PER_USER, 2 * BLOCK_CELLS):
            block = _build_block(
                batch.slice(starts[user_slice.start], sizes[user_slice].sum()),
                sizes[user_slice],
                known_items,
            )
            # Use plain tuples: when this package is pickled by value, workers cannot import its classes by name.
            arrays = (
                block.user_ids,
                block.n_ratings,
                tuple(block.by_user),
                tuple(block.by_item),
            )
            yield pa.record_batch({"block": [pickle.dumps(arrays)]})


def _build_block(
    cells: pa.RecordBatch, user_sizes: np.ndarray, item_ids: pa.Array
) -> Block:
    user_idx = downcast_indices(np.arange(len(user_sizes))).repeat(user_sizes)
    item_idx = downcast_indices(to_numpy(pc.index_in(cells["item_id"], item_ids)))
    counts = to_numpy(cells["count"])
    totals = to_numpy(cells["total"])
    subsets = np.array(
        [
            to_numpy(cells[name])
            for name in cells.column_names
            if name.startswith(SUBSET_PREFIX)
        ]
    )
    # Sort deterministically, regardless of input order, so that results are bitwise reproducible.
    value_ranks = (
        downcast_indices(np.searchsorted(np.unique(column), column))
        for column in (counts, totals)
    )
    by_user = np.lexsort(
        (*np.packbits(subsets, axis=0), *value_ranks, item_idx, user_idx)
    )
    by_item = by_user[np.argsort(item_idx[by_user], kind="stable")]
    sides = (
        stack_cells(
            row_idx[order],
            col_idx[order],
            counts[order],
            totals[order],
            subsets.take(order, axis=1),
        )
        for row_idx, col_idx, order in (
            (user_idx, item_idx, by_user),
            (item_idx, user_idx, by_item),
        )
    )
    starts = run_starts(user_idx)
    return Block(
        to_numpy(cells["user_id"])[starts],
        np.add.reduceat(to_numpy(cells["n_ratings"]), starts),
        *sides,
    )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for block in batch["block"]:
            user_ids, n_ratings, by_user, by_item = pickle.loads(block.as_buffer())
            yield Block(
                user_ids, n_ratings, StackedCells(*by_user), StackedCells(*by_item)
            )


def _solve_users(
    block: Block, track: Track, items: np.ndarray, background: float
) -> np.ndarray:
    moments = block.by_user.moments(items, track.subset)
    if background:
        moments += background * gram_moments(items)
    users = np.empty((len(block.user_ids), track.rank))
    users[block.by_user.owners] = solve(moments, track.rank, track.reg_param)
    return users


def _sum_item_moments(
    blocks: Iterable[pa.RecordBatch], states: States, background: float, n_shards: int
) -> Iterator[pa.RecordBatch]:
    sums = [np.zeros((len(items), n_moments(track.rank))) for track, items in states]
    for block in _unpack(blocks):
        for total, (track, items) in zip(sums, states):
            users = _solve_users(block, track, items, background)
            total[block.by_item.owners] += block.by_item.moments(users, track.subset)
            if background:
                total += background * gram_moments(users)
    partition_id = TaskContext.get().partitionId()
    for shard, shard_sums in enumerate(np.array_split(np.hstack(sums), n_shards)):
        yield pa.record_batch(
            {
                "shard": np.int32([shard]),
                "task": np.int32([partition_id]),
                "moments": [shard_sums.tobytes()],
            }
        )


def _solve_items(
    batches: Iterable[pa.RecordBatch], tracks: list[Track]
) -> Iterator[pa.RecordBatch]:
    sums = pa.Table.from_batches(batches)
    widths = [n_moments(track.rank) for track in tracks]
    # Sum in task order rather than arrival order, so that results are bitwise reproducible.
    total = sum(
        np.frombuffer(sums["moments"][row].as_buffer())
        for row in np.argsort(to_numpy(sums["task"]))
    )
    by_track = _split_columns(total.reshape(-1, sum(widths)), widths)
    vectors = np.hstack(
        [
            solve(moments, track.rank, track.reg_param)
            for track, moments in zip(tracks, by_track)
        ]
    )
    yield pa.record_batch(
        {"shard": to_numpy(sums["shard"])[:1], "vectors": [vectors.tobytes()]}
    )


def _split_columns(matrix: np.ndarray, widths: list[int]) -> list[np.ndarray]:
    return np.hsplit(matrix, np.cumsum(widths)[:-1])
