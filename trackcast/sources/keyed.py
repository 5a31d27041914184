"""A primary-key table with incremental upserts whose cost scales with the size of the changes."""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from trackcast.functions.hashing import hash_bucket
from trackcast.operators.ranking import latest_per_key
from trackcast.sources import files
from trackcast.sources.store import VersionedFolder

DELETED = "_deleted"

_PART = "_part"
_VERSION = "_version"
_LAYOUT = "_layout.json"


@dataclass(frozen=True)
class KeyedTable:
    """An LSM-style table, hashed by key into buckets of about ``part_rows`` rows.

    Each bucket holds a few sorted runs of Parquet files. A commit adds a run to every affected
    bucket and compacts the latest runs into it while they are at most twice its size. A bucket
    therefore has a logarithmic number of runs, and is fully rewritten only when its deltas reach
    half its size. Every version has a layout file (manifest) listing its runs.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    part_rows: int = 5_000_000

    def version(self) -> int | None:
        """Return the latest commit version: 0 after :meth:`create`, and ``None`` before it."""
        return max(self._commits.versions(), default=None)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if self.version() is None:
            buckets = [
                [] for _ in range(math.ceil(max(df.count(), 1) / self.part_rows))
            ]
            self._write(df, 0, {"schema": df.schema.jsonValue(), "parts": buckets})

    def commit(self, df: DataFrame, version: int) -> None:
        """Upsert the rows of ``df``, deleting those whose optional ``DELETED`` column is true.

        Commits are idempotent per version, so a batch can be replayed after a restart.
        """
        if not self._commits.has(version):
            self._write(df, version, self._layout())

    def changed(self, version: int) -> DataFrame:
        """Return the rows upserted by the given commit."""
        layout = self._layout(version)
        dir_name = self._commits.versions()[version].split("/")[-1]
        runs = [
            run
            for runs in layout["parts"]
            for run in runs
            if run[0].startswith(dir_name)
        ]
        return _drop_tombstones(
            self._scan(layout, runs).filter(col(_VERSION) == version)
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``."""
        layout = self._layout(version)
        return self._current(*self._first_and_later(layout, layout["parts"]))

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose keys are in ``keys_df``, pruning by bucket and key range."""
        layout = self._layout(version)
        first_key = col(self.keys[0])
        bucket_ids, min_key, max_key = keys_df.agg(
            collect_set(self._part(layout)), F.min(first_key), F.max(first_key)
        ).first()
        keys = keys_df.select(*self.keys).distinct()
        base_df, delta_df = (
            df.filter(first_key.between(min_key, max_key)).join(
                keys, keys.columns, "left_semi"
            )
            for df in self._first_and_later(
                layout, [layout["parts"][i] for i in bucket_ids]
            )
        )
        return self._current(base_df, delta_df)

    def _write(self, df: DataFrame, version: int, layout: dict) -> None:
        is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
        df = df.withColumns({DELETED: is_deleted, _VERSION: lit(version).cast("long")})
        with self._commits.publish(version) as folder:
            runs_to_compact = []
            for bucket_id, n_rows in df.groupBy(self._part(layout)).count().collect():
                runs = layout["parts"][bucket_id]
                while runs and runs[-1][1] <= 2 * n_rows:
                    runs_to_compact.append(runs.pop())
                    n_rows += runs_to_compact[-1][1]
                runs.append((f"{folder.split('/')[-1]}/{_PART}={bucket_id}", n_rows))
            if runs_to_compact:
                combined_df = self._scan(layout, runs_to_compact).unionByName(df)
                df = latest_per_key(combined_df, self.keys, [_VERSION])
            bucketed_df = df.withColumn(_PART, self._part(layout)).hint(
                "rebalance", _PART
            )
            bucketed_df.sortWithinPartitions(_PART, *self.keys).write.parquet(
                folder, partitionBy=_PART
            )
            files.write_bytes(
                self.spark, f"{folder}/{_LAYOUT}", json.dumps(layout).encode()
            )

    def _current(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(delta_df, list(self.keys), "left_anti")
        return _drop_tombstones(
            latest_per_key(delta_df, self.keys, [_VERSION]).unionByName(unchanged_df)
        )

    def _first_and_later(
        self, layout: dict, buckets: list[list]
    ) -> tuple[DataFrame, DataFrame]:
        return (
            self._scan(layout, [run for runs in buckets for run in runs[:1]]),
            self._scan(layout, [run for runs in buckets for run in runs[1:]]),
        )

    def _scan(self, layout: dict, runs: Iterable[tuple[str, int]]) -> DataFrame:
        schema = (
            StructType.fromJson(layout["schema"])
            .add(DELETED, "boolean")
            .add(_VERSION, "long")
        )
        folders = [f"{self._commits.path}/{run_dir}" for run_dir, _ in runs]
        return self.spark.read.schema(schema).parquet(*folders)

    def _layout(self, version: int | None = None) -> dict:
        """Load the layout: ``schema``, and ``parts`` with each bucket's (folder, size) runs."""
        folders = self._commits.versions()
        latest = max(v for v in folders if version is None or v <= version)
        return json.loads(files.read_bytes(self.spark, f"{folders[latest]}/{_LAYOUT}"))

    def _part(self, layout: dict) -> Column:
        return hash_bucket(len(layout["parts"]), "part", *self.keys)

    @property
    def _commits(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/commits")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(DELETED)).drop(DELETED, _VERSION)
