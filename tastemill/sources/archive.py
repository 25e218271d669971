"""Restore archived data to its original file format for reloads and backfills.

No rows are added, modified or dropped.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.times import epoch_micros
from tastemill.sources import files, scratch
from tastemill.sources.dataset import read_parquet_stream


def restore_rating_files(lines: DataFrame, output_dir: str | None = None) -> str:
    """Append archived (file_name, line) rows to ``output_dir`` as text and return the directory.

    Each source file becomes a partition directory, so multiple tasks can write a large file in parallel.
    """
    output_dir = output_dir or scratch.new_scratch_path(
        lines.sparkSession, "rating-files"
    )
    lines.select("file_name", "line").write.mode("append").partitionBy(
        "file_name"
    ).text(output_dir)
    return output_dir


def restore_catalog_file(lines: DataFrame) -> str:
    """Write archived (line_id, line) rows as text part files whose names sort in line order."""
    output_dir = scratch.new_scratch_path(lines.sparkSession, "catalog-file")
    lines.orderBy("line_id").select("line").write.text(output_dir)
    return output_dir


class Replay:
    """Replay tables as ``streams`` by writing them to landing directories in equal arrival-time intervals.

    Each keyword argument maps a non-null arrival time column name to its DataFrame.
    """

    def __init__(self, n_batches: int, **tables: DataFrame):
        arrival_times = [
            df.select(epoch_micros(time_col).alias("at"))
            for time_col, df in tables.items()
        ]
        self._first, last_arrival = (
            reduce(DataFrame.union, arrival_times)
            .agg(F.min("at"), F.max("at"))
            .fillna(0)
            .first()
        )
        self._span = (last_arrival - self._first) // n_batches + 1
        self._n_deliveries = n_batches
        self._tables = tables
        self._inboxes, self.streams = {}, []
        for time_col, df in tables.items():
            landing_dir = self._inboxes[time_col] = scratch.new_scratch_path(
                df.sparkSession, "inbox"
            )
            fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, landing_dir)
            fs.mkdirs(hadoop_path)
            self.streams.append(
                read_parquet_stream(df.sparkSession, landing_dir, df.schema)
            )

    def land(self, batch_index: int, time_col: str) -> None:
        start = self._first + batch_index * self._span
        in_batch = epoch_micros(time_col).between(start, start + self._span - 1)
        self._tables[time_col].filter(in_batch).write.parquet(
            self._inboxes[time_col], "append"
        )

    def __iter__(self) -> Iterator[list[DataFrame]]:
        """Write one batch of every table per iteration and yield the streams."""
        for batch_index in range(self._n_deliveries):
            for time_col in self._tables:
                self.land(batch_index, time_col)
            yield self.streams
