"""Exact top-k search by dot product, without materializing the query-target cross join.

Each task multiplies a block of query vectors by a block of target vectors and emits only the top k
matches per query. The bounded side is broadcast if it passes a size check. Otherwise both sides are
hash-partitioned into blocks of bounded size, every query block is scored against every target shard
once, and a group limit merges the per-shard results.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill import settings
from tastemill.functions.arrays import (
    lengths_to_offsets,
    count_prior_duplicates,
    flatten_with_row_indices,
    positions_in_runs,
    to_matrix,
    to_numpy,
)
from tastemill.functions.selection import (
    SCORES_PER_BATCH,
    TopKResult,
    top_k_dot_products,
)
from tastemill.functions.shortlists import shortlist_top_k
from tastemill.functions.vectors import TIE_DECIMALS, score_desc
from tastemill.operators.frames import (
    fetch_if_at_most,
    shuffle_partitions,
    repartition_small_input,
)
from tastemill.operators.joins import join_dimension, with_size_stats, filter_by_keys
from tastemill.operators.windows import top_k_per_group

MATCH_SCHEMA = "query BIGINT, place INT, target BIGINT, score DOUBLE"


@dataclass(frozen=True)
class SearchSpec:
    """Search parameters, including the id and rank column names of the input and output.

    Set ``few_queries`` when the targets are the unbounded side. Setting ``tastes``, a few unit-length centroids,
    makes the search approximate: each query scores only the shortlist for its nearest centroid.
    """

    query_id: str
    target_id: str
    rank_name: str
    k: int
    vector_length: int
    rounded_ties: bool = False
    few_queries: bool = False
    tastes: np.ndarray | None = None

    def merge(self, partial_matches: DataFrame) -> DataFrame:
        """Merge per-task results into the overall top ``k`` matches for each query."""
        order_by = [
            score_desc("score") if self.rounded_ties else F.desc("score"),
            "target",
        ]
        return top_k_per_group(partial_matches, "query", order_by, self.k, "place")


def find_top_matches(
    spec: SearchSpec,
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None = None,
    allowed_tags: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` targets per query, ranked by ``score`` descending and then target id ascending.

    Both sides have one row of ``features`` per id. ``excluded`` lists (query id, target id) pairs
    to skip. If ``allowed_tags`` is given as (query id, tag) rows, a target is eligible only for the
    queries that list its ``tag``. Duplicates in ``excluded`` or ``allowed_tags`` have no effect.
    """
    if spec.k < 1:
        raise ValueError("k must be at least 1")
    if allowed_tags is not None and (spec.few_queries or spec.tastes is not None):
        raise ValueError(
            "tags need an exact search in which the targets are the smaller side"
        )
    spark = queries.sparkSession
    query_id = F.col(spec.query_id).cast("long")
    target_id = F.col(spec.target_id).cast("long")
    queries = queries.select(query_id.alias("query"), F.col("features").alias("vector"))
    targets = targets.select(
        target_id.alias("target"),
        "features",
        *([] if allowed_tags is None else ["tag"]),
    )
    if excluded is not None:
        excluded = excluded.select(query_id.alias("query"), target_id.alias("target"))
    if allowed_tags is not None:
        allowed_tags = allowed_tags.select(query_id.alias("query"), "tag")

    max_rows = settings.MAX_BROADCAST_VALUES.get(spark) // max(
        spec.vector_length, spec.k * spec.few_queries, 1
    )
    broadcast_table = fetch_if_at_most(
        queries if spec.few_queries else targets, max_rows
    )
    if broadcast_table is None:
        matches = _search_in_blocks(spec, queries, targets, excluded, allowed_tags)
    elif spec.few_queries:
        matches = _search_by_target_scan(
            spec, queries, targets, excluded, broadcast_table
        )
    else:
        matches = _search_by_broadcast(
            spec, queries, targets, excluded, allowed_tags, broadcast_table
        )
    return matches.select("query", "place", "target", "score").toDF(
        spec.query_id, spec.rank_name, spec.target_id, "score"
    )


def _search_by_broadcast(
    spec: SearchSpec,
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None,
    allowed_tags: DataFrame | None,
    target_table: pa.Table,
) -> DataFrame:
    spark = queries.sparkSession
    broadcast_targets = spark.sparkContext.broadcast(target_table)
    if excluded is not None:
        excluded = excluded.join(
            F.broadcast(targets.select("target")), "target", "left_semi"
        )
    queries = repartition_small_input(
        _with_exclusions_and_tags(queries, ["query"], excluded, allowed_tags, targets),
        "query",
    )
    return queries.mapInArrow(
        lambda batches: _match_batches(spec, batches, broadcast_targets.value),
        MATCH_SCHEMA,
    )


def _search_by_target_scan(
    spec: SearchSpec,
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None,
    query_table: pa.Table,
) -> DataFrame:
    """Broadcast the queries and scan each target partition, keeping a running top k per query."""
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        query_table.sort_by("query")
    )
    if excluded is not None:
        excluded = excluded.join(
            F.broadcast(queries.select("query")), "query", "left_semi"
        )
        exclusions_by_target = excluded.groupBy("target").agg(
            F.collect_set("query").alias("barred_for")
        )
        targets = targets.join(exclusions_by_target, "target", "left")

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = []
        for batch in batches:
            batch_queries = broadcast_queries.value
            if "barred_for" in batch.column_names:
                batch_queries = batch_queries.append_column(
                    "excluded",
                    _group_exclusions_by_query(to_numpy(batch_queries["query"]), batch),
                )
            if candidates := [
                *top_matches,
                *_match_batches(spec, batch_queries.to_batches(), pa.table(batch)),
            ]:
                top_matches = [_keep_top_k(spec, pa.concat_batches(candidates))]
        return iter(top_matches)

    return spec.merge(targets.mapInArrow(scan_partition, MATCH_SCHEMA))


def _group_exclusions_by_query(
    query_ids: np.ndarray, targets: pa.RecordBatch
) -> pa.ListArray:
    target_indices, excluded_query_ids = flatten_with_row_indices(targets["barred_for"])
    query_indices = np.searchsorted(query_ids, to_numpy(excluded_query_ids))
    offsets = lengths_to_offsets(
        np.bincount(query_indices, minlength=len(query_ids))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, targets["target"].take(target_indices[np.argsort(query_indices)])
    )


def _keep_top_k(spec: SearchSpec, matches: pa.RecordBatch) -> pa.RecordBatch:
    query_ids, target_ids, scores = (
        to_numpy(matches[name]) for name in ("query", "target", "score")
    )
    order = np.lexsort(
        (
            target_ids,
            -np.rint(scores * 10.0**TIE_DECIMALS) if spec.rounded_ties else -scores,
            query_ids,
        )
    )
    return matches.take(order[positions_in_runs(query_ids[order]) < spec.k])


def _search_in_blocks(
    spec: SearchSpec,
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None,
    allowed_tags: DataFrame | None,
) -> DataFrame:
    spark = queries.sparkSession
    block_rows = settings.SEARCH_BLOCK_ROWS.get(spark)
    n_blocks, n_shards = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, targets)
    )
    targets = targets.withColumn("shard", hash_to_group(n_shards, "target"))
    if excluded is not None:
        excluded = filter_by_keys(excluded, targets, "target").withColumn(
            "shard", hash_to_group(n_shards, "target")
        )
    queries = _with_exclusions_and_tags(
        queries.withColumn("shard", explode_to_all_groups(n_shards)),
        ["query", "shard"],
        excluded,
        allowed_tags,
        targets,
    )

    def group_by_cell(df: DataFrame, block: Column) -> GroupedData:
        n_tasks = min(n_blocks * n_shards, shuffle_partitions(spark))
        cell = F.col("block") * n_shards + F.col("shard")
        assigned = df.withColumn("block", block).withColumns(
            {"cell": cell, "task": (cell % n_tasks).cast("int")}
        )
        return assigned.repartitionById(n_tasks, "task").groupBy("task", "cell")

    def match_cell(query_block: pa.Table, target_shard: pa.Table) -> pa.Table:
        matches = list(_match_batches(spec, query_block.to_batches(), target_shard))
        return pa.Table.from_batches(matches) if matches else pa.table({})

    cells = group_by_cell(queries, hash_to_group(n_blocks, "query")).cogroup(
        group_by_cell(targets, explode_to_all_groups(n_blocks))
    )
    return spec.merge(cells.applyInArrow(match_cell, MATCH_SCHEMA))


def hash_to_group(n_groups: int, id_column: str) -> Column:
    """Hash an id column to a zero-based group index."""
    return F.pmod(F.xxhash64(F.col(id_column).cast("long")), F.lit(n_groups))


def explode_to_all_groups(n_groups: int) -> Column:
    """Replicate each row once per group index."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1)))


def _with_exclusions_and_tags(
    queries: DataFrame,
    keys: list[str],
    excluded: DataFrame | None,
    allowed_tags: DataFrame | None,
    targets: DataFrame,
) -> DataFrame:
    """Add each query's exclusions and allowed tags as sets, each bounded by the size of one target shard."""
    if excluded is not None:
        queries = queries.join(
            excluded.groupBy(*keys).agg(F.collect_set("target").alias("excluded")),
            keys,
            "left",
        )
    if allowed_tags is not None:
        matched_tags = join_dimension(
            allowed_tags,
            with_size_stats(targets.select("tag", *keys[1:]).distinct()),
            "tag",
        )
        queries = queries.join(
            matched_tags.groupBy(*keys).agg(F.collect_set("tag").alias("tags")), keys
        )
    return queries


def _match_batches(
    spec: SearchSpec, batches: Iterable[pa.RecordBatch], target_table: pa.Table
) -> Iterator[pa.RecordBatch]:
    if not target_table.num_rows:
        return
    shard = _TargetShard(target_table.sort_by("target"), spec)
    for batch in batches:
        chunk_size = max(
            8,
            (
                SCORES_PER_BATCH // target_table.num_rows
                if spec.tastes is None
                else batch.num_rows
            ),
        )
        for offset in range(0, batch.num_rows, chunk_size):
            queries = batch.slice(offset, chunk_size)
            for query_indices, ranks, target_indices, scores in shard.best_for(queries):
                columns = [
                    to_numpy(queries["query"])[query_indices],
                    ranks,
                    shard.ids[target_indices],
                    scores,
                ]
                yield pa.record_batch(columns, ["query", "place", "target", "score"])


class _TargetShard:
    """A task-local shard of targets, sorted by id."""

    def __init__(self, rows: pa.Table, spec: SearchSpec):
        self.ids = to_numpy(rows["target"])
        self.vectors = dedup_keys = to_matrix(rows["features"], spec.vector_length)
        if "tag" in rows.column_names:
            self._tags = rows["tag"].combine_chunks().dictionary_encode("encode")
            dedup_keys = np.column_stack([self.vectors, to_numpy(self._tags.indices)])
        # A target with k or more earlier duplicates can reach the top k only if the query excludes enough of them.
        self._exclusions_needed = count_prior_duplicates(dedup_keys) - spec.k + 1
        self._search = spec

    def best_for(self, queries: pa.RecordBatch) -> Iterable[TopKResult]:
        query_vectors = to_matrix(queries["vector"], self._search.vector_length)
        k = self._search.k
        query_indices = target_indices = np.empty(0, dtype=np.int64)
        if "excluded" in queries.column_names:
            query_indices, excluded_ids = flatten_with_row_indices(queries["excluded"])
            target_indices = np.searchsorted(self.ids, excluded_ids)
        if self._search.tastes is not None:
            return shortlist_top_k(
                query_vectors,
                self.vectors,
                (query_indices, target_indices),
                k,
                self._search.tastes,
            )
        decimals = TIE_DECIMALS if self._search.rounded_ties else None
        return [
            top_k_dot_products(
                query_vectors,
                self.vectors,
                self._barred_for(queries, query_indices, target_indices),
                k,
                decimals,
            )
        ]

    def _barred_for(
        self, queries: pa.RecordBatch, row: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Return a per-query mask of targets that are excluded, lack an allowed tag or cannot reach the top k."""
        exclusion_mask = np.zeros((queries.num_rows, len(self.ids)), dtype=bool)
        exclusion_mask[row, target] = True
        if self._exclusions_needed.max() > 0:
            exclusion_mask |= (
                self._exclusions_needed
                > np.bincount(row, minlength=queries.num_rows)[:, None]
            )
        if "tags" in queries.column_names:
            row, tags = flatten_with_row_indices(queries["tags"])
            lacks_tag = np.ones(
                (queries.num_rows, len(self._tags.dictionary)), dtype=bool
            )
            lacks_tag[row, to_numpy(pc.index_in(tags, self._tags.dictionary))] = False
            exclusion_mask |= lacks_tag.take(to_numpy(self._tags.indices), axis=1)
        return exclusion_mask
