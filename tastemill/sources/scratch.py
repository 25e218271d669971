"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet tables. Unlike cached blocks, they survive executor
loss, truncate the lineage of iterative jobs, and give the planner accurate size statistics.
This module only deletes directories that it created.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources import files

_application_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scope``, or else the application, exits."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    read_session: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back, using ``read_session`` if given."""
    spark = read_session or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(files.escape_glob(path))
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result, which must no longer be in use. No-op for other DataFrames."""
    if path := _materialized_paths.pop(df, None):
        fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, so long-running jobs do not exhaust storage."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = f"{get_shared_folder(spark).rstrip('/')}/tastemill-{uuid.uuid4().hex}"
        fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[app_id] = app_dir
    return _application_folders[app_id]
