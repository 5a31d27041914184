"""Versioned, append-only table storage in plain Parquet folders.

Every write goes to a new version folder and is committed by writing a marker file last. A job that
fails mid-write therefore leaves the previous version readable, and nothing is ever deleted.
Each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackcast.sources import files

_MARKER = "_PUBLISHED"
_VERSION_FILE_PATTERN = r"/v([0-9]+)-[0-9a-f]+/[^/]+$"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder with one numbered subfolder per version."""

    spark: SparkSession
    path: str

    def versions(self) -> dict[int, str]:
        """Map each committed version to its folder, oldest first."""
        markers = files.find(self.spark, self.path, f"v*/{_MARKER}")
        return {
            int(re.search(_VERSION_FILE_PATTERN, marker)[1]): marker.removesuffix(
                f"/{_MARKER}"
            )
            for marker in markers
        }

    def latest(self) -> str:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return versions[max(versions)]

    def has(self, version: int) -> bool:
        return bool(files.find(self.spark, self.path, f"v{version:09d}-*/{_MARKER}"))

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the block succeeds."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        folder = f"{self.path}/v{version:09d}-{uuid.uuid4().hex[:12]}"
        yield folder
        files.write_bytes(self.spark, f"{folder}/{_MARKER}", b"")


def write_table(
    df: DataFrame,
    path: str,
    version: int | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new table version and return a DataFrame backed by the written files."""
    with VersionedFolder(df.sparkSession, path).publish(version) as folder:
        df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by :func:`write_table`."""
    return spark.read.parquet(VersionedFolder(spark, path).latest())


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so scans need no Python worker."""
    struct = StructType.fromDDL(schema)
    if not rows:
        return create_empty_table(spark, struct)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), struct.names), struct
    ).coalesce(1)


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of versioned batches. Appends are idempotent per version."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def exists(self) -> bool:
        return bool(self._parts.versions())

    def append(self, df: DataFrame, version: int) -> None:
        if not self._parts.has(version):
            write_table(df, self._parts.path, version)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *self._parts.versions().values()
        )

    @property
    def _parts(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/parts")
