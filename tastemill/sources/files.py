"""Hadoop FileSystem helpers for paths on HDFS, object stores or mounted file systems."""

import re
import uuid
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

# Hidden metadata files and directories that writers and file browsers create alongside the data.
BOOKKEEPING = re.compile(
    r"_SUCCESS|_temporary|_superseded|_(common_|spark_)?metadata|\..*\.crc|\.DS_Store"
)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape wildcard characters in ``path``, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_input(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern has no matches."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"no input at {pattern}")


def find_hidden_inputs(spark: SparkSession, pattern: str) -> list[str]:
    """Return paths at or under ``pattern`` that contain data but that Spark skips as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    hidden_siblings = (
        fs.globStatus(hadoop_path.getParent().suffix("/[_.]*"))
        if hadoop_path.getParent()
        else None
    )
    candidates = [
        status
        for status in hidden_siblings or []
        if fnmatchcase(status.getPath().getName(), hadoop_path.getName())
    ]
    while fs.globStatus(hadoop_path.suffix("/*")):
        candidates += fs.globStatus(hadoop_path.suffix("/[_.]*"))
        hadoop_path = hadoop_path.suffix("/*")
    skipped = []
    for path in (status.getPath() for status in candidates):
        name = path.getName()
        is_partition = name.startswith("_") and "=" in name
        if not is_partition and not any(
            path.toString().startswith(f"{ancestor}/") for ancestor, _ in skipped
        ):
            has_data = (
                not BOOKKEEPING.fullmatch(name)
                and fs.getContentSummary(path).getLength() > 0
            )
            skipped.append((path.toString(), has_data))
    return [path for path, has_data in skipped if has_data]


def require_unused_path(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and ``overwrite`` is not set."""
    if not overwrite and exists(spark, path):
        raise FileExistsError(
            f"{path} already exists; request overwrite to supersede it"
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")
