"""Export plain files directly to a directory, for consumers that do not use this library.

An export is written to a hidden staging directory and moved into place, with the ``_SUCCESS`` marker last.
Overwriting deletes nothing: the previous export's files are archived under ``_superseded/``, which readers
of the directory skip, and unrelated files are left untouched.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources import files
from tastemill.sources.table import IncompleteTableError

SUCCESS_MARKER = "_SUCCESS"
DATA_FILE_PATTERN = re.compile(r"(.+/)?export-\d+-[0-9a-f-]{36}.*")
HIDDEN_FOLDER_PATTERN = re.compile(r"_superseded|_draft-[0-9a-f]{32}")


def require_no_export(spark: SparkSession, export_dir: str, overwrite: bool) -> None:
    """Raise if ``export_dir`` exists, unless ``overwrite`` is set or it holds only an interrupted export."""
    names = _list_entries(spark, export_dir)
    if not names or not all(
        DATA_FILE_PATTERN.fullmatch(name) or HIDDEN_FOLDER_PATTERN.fullmatch(name)
        for name in names
    ):
        files.require_unused_path(spark, export_dir, overwrite)


def write_export(
    df: DataFrame, export_dir: str, file_format: str, overwrite: bool = False, **options
) -> None:
    """Write ``df`` to ``export_dir``, passing ``options`` to the DataFrameWriter."""
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    require_no_export(spark, export_dir, overwrite)
    staging_dir = f"{export_dir}/_draft-{run_id}"
    df.write.save(staging_dir, file_format, **options)
    for name in _list_entries(spark, export_dir):
        if name == SUCCESS_MARKER or DATA_FILE_PATTERN.fullmatch(name):
            files.move(
                spark,
                f"{export_dir}/{name}",
                f"{export_dir}/_superseded/{run_id}/{name}",
            )
    for name in _list_entries(spark, staging_dir):
        if DATA_FILE_PATTERN.fullmatch(
            final_name := re.sub("(^|/)part-", r"\1export-", name)
        ):
            files.move(spark, f"{staging_dir}/{name}", f"{export_dir}/{final_name}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
    fs.delete(hadoop_path, True)
    files.create_text(spark, f"{export_dir}/{SUCCESS_MARKER}", "")


def read_export(
    spark: SparkSession, export_dir: str, file_format: str, **options
) -> DataFrame:
    """Read an export, raising ``IncompleteTableError`` if its success marker is missing."""
    if not files.exists(spark, f"{export_dir}/{SUCCESS_MARKER}"):
        raise IncompleteTableError(f"{export_dir} holds no finished export")
    return spark.read.load(files.escape_glob(export_dir), file_format, **options)


def _list_entries(spark: SparkSession, directory: str) -> list[str]:
    """List relative paths in ``directory``, success marker first, recursing into partitions such as 'split=test/'."""
    names = []
    for name in sorted(
        files.list_children(spark, directory), key=lambda name: name != SUCCESS_MARKER
    ):
        is_partition = "=" in name and files.is_folder(spark, f"{directory}/{name}")
        names += (
            [f"{name}/{child}" for child in _list_entries(spark, f"{directory}/{name}")]
            if is_partition
            else [name]
        )
    return names
