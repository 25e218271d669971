"""Spark session helpers for the CLI and tests. Library functions accept any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    local_cores: int | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("tastemill")
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            # With the default page size, even tiny sorts and aggregations first zero a page of up to 64 MB.
            .config("spark.buffer.pageSize", "2m")
            .config("spark.python.sql.dataFrameDebugging.enabled", False)
            .config("spark.ui.enabled", False)
            .config("spark.ui.showConsoleProgress", False)
        )
    return builder.config(map=extra_conf or {}).getOrCreate()


@contextmanager
def configured(
    spark: SparkSession, values: dict[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override Spark config values. Streaming queries started inside the block keep the overrides."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
