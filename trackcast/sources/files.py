"""File utilities for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([*?\[\]{}])", r"\\\1", folder)
    fs, glob_path = resolve_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder. Raises ``OSError`` if ``dst`` exists or the rename fails."""
    (fs, src_path), (_, dst_path) = resolve_path(spark, src), resolve_path(spark, dst)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not move {src} to {dst}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fails if the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
