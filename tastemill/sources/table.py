"""Versioned output tables with atomic commits.

Spark writes each change to a new directory under ``data/``. A small numbered manifest under
``versions/`` then lists the directories that make up the table. A job that fails before writing
the manifest leaves the table unchanged, and files that readers may be using are never modified
or deleted. Concurrent writers are not supported.

A keyed table is partitioned by a hash bucket of its first key and sorted within each bucket.
Lookups read only the buckets for their keys, and the bucket count increases as the table grows.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill import settings
from tastemill.operators.frames import (
    estimate_input_bytes,
    estimate_partition_count,
    shuffle_partitions,
)
from tastemill.operators.joins import filter_by_keys
from tastemill.sources import files

# Number of same-generation deltas that are compacted into one delta of the next generation. This keeps
# both the number of directories to read and the rewrites per row logarithmic in the number of changes.
CHANGES_PER_MERGE = 8
# Rebucket the table once its buckets exceed their target size by this factor.
BUCKET_GROWTH = 4
# Cap the bucket count to keep file listing fast. Past this limit, buckets grow in size instead.
MAX_BUCKETS = 1 << 16


class IncompleteTableError(RuntimeError):
    """The table version has not been committed, or some of its data files are missing."""


class Table:
    """A versioned table at ``path``. ``keys`` are the non-null columns that ``upsert`` and ``merge`` match on.

    ``bucket_by`` sets the bucketing column used for lookups in a table without keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        bucket_by = keys[0] if keys else bucket_by
        self._layout = {
            "keys": self.keys,
            "partition_by": list(partition_by),
            "bucket_by": bucket_by,
        }

    def version(self) -> int:
        """Return the current version (1-based), or 0 if none is committed. Avoids a directory listing."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._version_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def exists(self) -> bool:
        return files.exists(self.spark, self._version_path(1))

    def require_unpublished(self, overwrite: bool) -> "Table":
        """Unless ``overwrite`` is set, require the path to be unused or hold only an uncommitted first write."""
        children = set(files.list_children(self.spark, self.path))
        if self.exists() or not {"data"} <= children <= {"data", "versions"}:
            files.require_unused_path(self.spark, self.path, overwrite)
        return self

    def properties(self, version: int | None = None) -> dict:
        """Return the table properties stored in the manifest."""
        return self._manifest(version)["properties"]

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self.properties().get("batch_id", -1) if self.exists() else -1

    def folders(self) -> list[str]:
        """Return the data directories of the current version. Any others under ``data/`` are superseded."""
        return [self._part_path(part) for part in self._manifest()["parts"]]

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read a version of the table, by default the current one.

        ``only`` contains a subset of the key columns and filters the read to matching rows before
        upserts are resolved. If it includes the first key, it also enables bucket pruning.
        """
        manifest = self._manifest(version)
        if only is None:
            return _resolve_current_rows(manifest, *self._scans(manifest))
        is_prunable = manifest["bucket_by"] in only.columns
        bucket_counts = dict(
            only.groupBy(_bucket(manifest) if is_prunable else F.lit(""))
            .count()
            .collect()
        )
        scans = self._scans(manifest, bucket_counts if is_prunable else None)
        if sum(bucket_counts.values()) * len(
            only.columns
        ) <= settings.MAX_BROADCAST_VALUES.get(self.spark):
            return _resolve_current_rows(
                manifest,
                *(
                    df.join(F.broadcast(only), only.columns, "left_semi")
                    for df in scans
                ),
            )
        join_key = F.struct(*only.columns).alias("_key")
        return _resolve_current_rows(
            manifest,
            *(
                filter_by_keys(df.select("*", join_key), only.select(join_key), "_key")
                for df in scans
            ),
        )

    def replace(self, rows: DataFrame, **properties) -> "Table":
        """Overwrite the table with ``rows``."""
        manifest = self._new_manifest(rows) | {"properties": properties}
        return self._commit(
            manifest, [self._write(manifest, _with_change_metadata(manifest, rows))]
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> "Table":
        """Append rows to a table without keys. Replaying a committed ``batch_id`` is a no-op."""
        if self.keys:
            raise ValueError("a table with keys takes upserts, not appends")
        return self._change(rows, None, batch_id)

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, delete: Column | None = None
    ) -> "Table":
        """Upsert ``rows``, replacing all existing rows with the same keys. Merge-on-read, for frequent writes.

        Rows matching ``delete`` are written as tombstones. Replaying a committed ``batch_id`` is a no-op.
        """
        if not self.keys:
            raise ValueError("an upsert needs a table with keys")
        return self._change(rows, delete, batch_id)

    def merge(self, rows: DataFrame) -> "Table":
        """Upsert ``rows`` by rewriting the affected buckets (copy-on-write), so frequent reads stay plain scans."""
        if not self.exists():
            return self.replace(rows)
        manifest = self._next_manifest()
        affected_buckets = {
            bucket for (bucket,) in rows.select(_bucket(manifest)).distinct().collect()
        }
        existing_rows = _resolve_current_rows(
            manifest, *self._scans(manifest, affected_buckets)
        )
        base_rows = _with_change_metadata(
            manifest | {"version": manifest["version"] - 1}, existing_rows
        )
        merged_part = self._write(
            manifest,
            _with_change_metadata(manifest, rows).unionByName(base_rows),
            newest_only=True,
        )
        remaining_parts = (
            _drop_buckets(part, affected_buckets) for part in manifest["parts"]
        )
        return self._commit(
            manifest,
            [*(part for part in remaining_parts if part["files"]), merged_part],
        )

    def compact(self) -> "Table":
        """Compact the table into one directory, resolving all upserts and adding buckets if its size requires."""
        manifest = self._rewritten(self._next_manifest())
        return self._commit(manifest, manifest["parts"])

    def _change(
        self, rows: DataFrame, delete: Column | None, batch_id: int | None
    ) -> "Table":
        manifest = self._next_manifest() if self.exists() else self._new_manifest(rows)
        if batch_id is not None:
            if manifest["properties"].get("batch_id", -1) >= batch_id:
                return self
            manifest["properties"]["batch_id"] = batch_id
        delta = self._write(
            manifest,
            _with_change_metadata(manifest, rows, delete),
            0 if manifest["parts"] else None,
        )
        parts = [*manifest["parts"], delta]
        while [part["generation"] for part in parts[-CHANGES_PER_MERGE:]] == [
            delta["generation"]
        ] * CHANGES_PER_MERGE:
            merged_rows = _merge_changes(
                self._scan(manifest, parts[-CHANGES_PER_MERGE:]), self.keys
            )
            delta = self._write(manifest, merged_rows, delta["generation"] + 1)
            parts[-CHANGES_PER_MERGE:] = [delta]
        return self._commit(manifest, parts)

    def _rewritten(self, manifest: dict) -> dict:
        rows = _with_change_metadata(
            manifest, _resolve_current_rows(manifest, *self._scans(manifest))
        )
        manifest = manifest | {
            "n_buckets": max(manifest["n_buckets"], self._buckets_needed(manifest))
        }
        return manifest | {"parts": [self._write(manifest, rows)]}

    def _buckets_needed(self, manifest: dict) -> int:
        total_bytes = sum(
            part["file_bytes"] * sum(part["files"].values())
            for part in manifest["parts"]
        )
        return min(
            MAX_BUCKETS,
            math.ceil(total_bytes / settings.TABLE_BUCKET_BYTES.get(self.spark)),
        )

    def _write(
        self,
        manifest: dict,
        rows: DataFrame,
        generation: int | None = None,
        newest_only: bool = False,
    ) -> dict:
        """Write a delta directory for ``generation``, or a base directory if no generation is given.

        ``newest_only`` drops each key's older versions, reusing the shuffle and sort that bucketing already requires.
        """
        part = {"name": uuid.uuid4().hex, "generation": generation}
        path = self._part_path(part)
        partition_cols = manifest["partition_by"]
        if manifest["bucket_by"]:
            partition_cols = ["_bucket", *partition_cols]
            rows = rows.withColumn("_bucket", _bucket(manifest))
            repartitioned = (
                self._newest_by_bucket(manifest, rows)
                if newest_only
                else rows.hint("rebalance", "_bucket")
            )
            rows = repartitioned.sortWithinPartitions(
                *partition_cols, *(manifest["keys"] or [manifest["bucket_by"]])
            )
        rows.write.parquet(path, partitionBy=partition_cols or None)
        written_rows = self.spark.read.schema(rows.schema).parquet(
            files.escape_glob(path)
        )
        relative_paths = [
            uri.rpartition(f"{part['name']}/")[2] for uri in written_rows.inputFiles()
        ]
        buckets = (
            (
                file_path.split("/")[0].removeprefix("_bucket=")
                if manifest["bucket_by"]
                else ""
            )
            for file_path in relative_paths
        )
        return part | {
            "files": Counter(buckets),
            "file_bytes": estimate_input_bytes(written_rows)
            // max(1, len(relative_paths)),
        }

    def _newest_by_bucket(self, manifest: dict, rows: DataFrame) -> DataFrame:
        """Return the latest rows per key, using one task per bucket, or several if buckets exceed their target size."""
        target_bytes = manifest["n_buckets"] * settings.TABLE_BUCKET_BYTES.get(
            self.spark
        )
        tasks_per_bucket = min(
            shuffle_partitions(self.spark),
            estimate_input_bytes(rows) // target_bytes + 1,
        )
        partition_id = F.col("_bucket").cast("int") * tasks_per_bucket + F.pmod(
            F.hash(*self.keys), F.lit(tasks_per_bucket)
        )
        repartitioned = rows.withColumn("_task", partition_id).repartitionById(
            manifest["n_buckets"] * tasks_per_bucket, "_task"
        )
        return _merge_changes(repartitioned, ["_bucket", *self.keys, "_task"]).drop(
            "_task"
        )

    def _scans(
        self, manifest: dict, buckets: Collection[str] | None = None
    ) -> list[DataFrame]:
        """Return a scan of the base rows in ``buckets`` (default: all), followed by a scan of their upserts, if any."""
        parts = [
            part
            for part in manifest["parts"]
            if buckets is None or part["files"].keys() & buckets
        ]
        upsert_parts = [
            part
            for part in parts
            if manifest["keys"] and part["generation"] is not None
        ]
        base_rows = self._scan(
            manifest, [part for part in parts if part not in upsert_parts], buckets
        )
        return (
            [base_rows, self._scan(manifest, upsert_parts, buckets)]
            if upsert_parts
            else [base_rows]
        )

    def _scan(
        self, manifest: dict, parts: list[dict], buckets: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if manifest["keys"]:
            schema = schema.add("_version", "long").add("_deleted", "boolean")
        expected_file_counts = {
            files.escape_glob(
                self._part_path(part) + (bucket and f"/_bucket={bucket}")
            ): n_files
            for part in parts
            for bucket, n_files in part["files"].items()
            if buckets is None or bucket in buckets
        }
        # Spark's partition discovery supports only one root directory per read.
        path_groups = (
            [[path] for path in expected_file_counts]
            if manifest["partition_by"] and expected_file_counts
            else [list(expected_file_counts)]
        )
        try:
            rows = reduce(
                DataFrame.unionByName,
                (
                    self.spark.read.schema(schema).parquet(*paths)
                    for paths in path_groups
                ),
            )
        except AnalysisException as error:
            raise IncompleteTableError(
                f"{self.path} cannot be read: {error}"
            ) from error
        if len(rows.inputFiles()) != sum(expected_file_counts.values()):
            raise IncompleteTableError(
                f"{self.path} should hold {sum(expected_file_counts.values())} data files here"
            )
        return rows.select(*schema.names)

    def _new_manifest(self, rows: DataFrame) -> dict:
        n_buckets = estimate_partition_count(rows) if self._layout["bucket_by"] else 1
        metadata = {
            "n_buckets": n_buckets,
            "parts": [],
            "properties": {},
            "schema": rows.schema.jsonValue(),
        }
        return {**self._layout, **metadata, "version": self.version() + 1}

    def _next_manifest(self) -> dict:
        manifest = self._manifest()
        return manifest | {"version": manifest["version"] + 1}

    def _commit(self, manifest: dict, parts: list[dict]) -> "Table":
        manifest = manifest | {"parts": parts}
        if (
            manifest["bucket_by"]
            and self._buckets_needed(manifest) > BUCKET_GROWTH * manifest["n_buckets"]
        ):
            manifest = self._rewritten(manifest)
        files.create_text(
            self.spark, self._version_path(manifest["version"]), json.dumps(manifest)
        )
        return self

    def _manifest(self, version: int | None = None) -> dict:
        path = self._version_path(version or self.version())
        if not files.exists(self.spark, path):
            raise IncompleteTableError(
                f"{self.path} holds no finished version {version or ''}".rstrip()
            )
        return json.loads(files.read_text(self.spark, path))

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"

    def _part_path(self, part: dict) -> str:
        return f"{self.path}/data/{part['name']}"


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a versioned table, falling back to plain Parquet."""
    table = Table(spark, path)
    if table.exists():
        return table.read()
    files.require_input(spark, path)
    return spark.read.parquet(path)


def _bucket(manifest: dict) -> Column:
    key_field = StructType.fromJson(manifest["schema"])[manifest["bucket_by"]]
    return F.pmod(
        F.xxhash64(F.col(key_field.name).cast(key_field.dataType)),
        F.lit(manifest["n_buckets"]),
    ).cast("string")


def _drop_buckets(part: dict, buckets: Collection[str]) -> dict:
    return part | {
        "files": {
            bucket: n_files
            for bucket, n_files in part["files"].items()
            if bucket not in buckets
        }
    }


def _with_change_metadata(
    manifest: dict, rows: DataFrame, delete: Column | None = None
) -> DataFrame:
    if not manifest["keys"]:
        return rows
    is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
    return rows.withColumns(
        {"_version": F.lit(manifest["version"]).cast("long"), "_deleted": is_deleted}
    )


def _resolve_current_rows(
    manifest: dict, base_rows: DataFrame, upserts: DataFrame | None = None
) -> DataFrame:
    keys = manifest["keys"]
    columns = StructType.fromJson(manifest["schema"]).names
    if upserts is not None:
        base_rows = base_rows.join(
            upserts.select(*keys), keys, "left_anti"
        ).unionByName(_merge_changes(upserts, keys))
    return (base_rows.filter(~F.col("_deleted")) if keys else base_rows).select(
        *columns
    )


def _merge_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows from each key's latest version, or all rows if there are no keys."""
    if not keys:
        return changes
    version_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("_version")))
    return changes.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
