"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no file or folder {path}")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme and host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def last_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the alphabetically last name in ``directory`` matching a glob, or ``None``."""
    fs, glob_path = _get_filesystem_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    matches = fs.globStatus(glob_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. ``path`` must not exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_hadoop_path(spark, source), target_path):
        raise OSError(f"could not move {source} to {target}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a directory under ``parent``. Only that directory is deleted on application exit."""
    temp_dir = f"{parent.rstrip('/')}/lodgelex-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
