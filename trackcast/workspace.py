"""Utilities for fault-tolerant intermediate results and concurrent Spark jobs."""

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trackcast.sources import files

MAX_PARALLEL_JOBS = 12

# The smallest Parquet input that justifies a separate task, and Spark's default split size.
_MIN_TASK_BYTES = 512 * 1024
_TARGET_TASK_BYTES = 128 * 1024 * 1024

_CHANGES_PER_CHECKPOINT = 10

# Imported modules exceed this object count, while a task that sums arrays stays well below it.
_MAX_GC_TRACKED_OBJECTS = 20_000

# Sparse partial sum: (partition index, (array shape, non-zero bitmask, non-zero values)).
_PartialSum = tuple[int, tuple[tuple[int, ...], np.ndarray, np.ndarray]]

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_dirs: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="trackcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_dir(spark)}/trackcast-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating lineage and preserving partitioning."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    return _register_materialized(
        checkpointed_df,
        checkpointed_df._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get(),
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class IterativeRDD:
    """A cached RDD for iterative updates, checkpointed periodically to truncate its lineage."""

    def __init__(self, spark: SparkSession, rdd: RDD):
        get_shared_dir(spark)
        self._spark = spark
        self._changes = 0
        self._folder = None
        self._versions = [rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)]

    def change(self, func: Callable) -> None:
        """Lazily map ``func`` over the elements. It is evaluated by the next :meth:`read`."""
        updated_rdd = (
            self._versions[-1].map(func).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )
        if self._changes % _CHANGES_PER_CHECKPOINT == 0:
            updated_rdd.checkpoint()
        self._versions.append(updated_rdd)
        self._changes += 1

    def read(self, action: Callable[[RDD], Any]) -> Any:
        """Run ``action``, which must read all partitions, then unpersist superseded versions."""
        *stale_rdds, latest_rdd = self._versions
        result = action(latest_rdd)
        if stale_rdds and latest_rdd.isCheckpointed():
            self._replace_checkpoint(latest_rdd.getCheckpointFile())
        self._release(len(stale_rdds))
        return result

    def close(self) -> None:
        self._release(len(self._versions))
        self._replace_checkpoint(None)

    def _release(self, n_versions: int) -> None:
        for _ in range(n_versions):
            self._versions.pop(0).unpersist()

    def _replace_checkpoint(self, folder: str | None) -> None:
        if self._folder:
            _delete_dir(self._spark, self._folder)
        self._folder = folder


def sum_of_partitions(
    add_up: Callable[[Iterable], np.ndarray], rdd: RDD, at_once: int = 256
) -> np.ndarray:
    """Sum per-partition arrays like ``treeReduce``, in a fixed order for deterministic rounding.

    ``at_once`` limits the fan-in of each task and of the driver. Partial sums are transferred in
    a sparse encoding.
    """
    sums = rdd.mapPartitionsWithIndex(partial(_pack_partition_sums, add_up))
    n_partitions = rdd.getNumPartitions()
    while n_partitions > at_once:
        n_partitions = math.ceil(n_partitions / at_once)
        sums = sums.partitionBy(n_partitions, int).mapPartitionsWithIndex(
            partial(_pack_partition_sums, _in_order)
        )
    return _in_order(sums.collect())


def stage(df: DataFrame, id_col: str) -> DataFrame:
    """Stage ``df`` as Parquet in the shared folder so that repeated scans can prune columns.

    A table small enough to leave cores idle is first repartitioned by ``id_col``.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if 2 * _MIN_TASK_BYTES <= size_bytes < n_cores * _TARGET_TASK_BYTES:
        df = df.repartition(min(n_cores, size_bytes // _MIN_TASK_BYTES), id_col)
    return write_scratch(df)


def write_scratch(df: DataFrame, **options) -> DataFrame:
    """Write ``df`` to a temporary Parquet folder, deleted on application exit at the latest."""
    spark = df.sparkSession
    path = resolve_output_dir(df.sparkSession, None)
    df.write.options(**options).parquet(path)
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return _register_materialized(spark.read.schema(df.schema).parquet(path), path)


def delete_intermediates(*intermediates: DataFrame) -> None:
    """Delete the files backing these DataFrames, ignoring any not materialized by this module."""
    for df in intermediates:
        if folder := _materialized_paths.pop(df, None):
            _delete_dir(df.sparkSession, folder)


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate results, except the one it returns.

    The returned DataFrame must be materialized or otherwise independent of the deleted files.
    """

    @wraps(job)
    def wrapper(*args, **options) -> DataFrame:
        folders = []
        token = _scratch_dirs.set(folders)
        try:
            result = job(*args, **options)
        finally:
            _scratch_dirs.reset(token)
        for folder in folders:
            if folder == _materialized_paths.get(result):
                _register_materialized(result, folder)
            else:
                _delete_dir(result.sparkSession, folder)
        return result

    return wrapper


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = MAX_PARALLEL_JOBS
) -> list:
    """Run independent jobs concurrently on the cluster and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        thread_targets = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in thread_targets]
        return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession,
    job: Callable,
    items: Iterable,
    at_once: int = MAX_PARALLEL_JOBS,
) -> list:
    """Apply ``job`` to each item using :func:`run_concurrently`."""
    return run_concurrently(
        spark, *[partial(job, item) for item in items], at_once=at_once
    )


def _pack_partition_sums(
    add_up: Callable, part: int, contents: Iterable
) -> list[_PartialSum]:
    _exclude_modules_from_gc()
    sums = add_up(contents)
    nonzero_mask = sums != 0
    return [
        (
            part,
            (
                sums.shape,
                np.packbits(nonzero_mask),
                sums.take(np.flatnonzero(nonzero_mask)),
            ),
        )
    ]


def _in_order(pieces: Iterable[_PartialSum]) -> np.ndarray:
    shapes, masks, value_arrays = zip(*(packed_sum for _, packed_sum in sorted(pieces)))
    total = np.zeros(
        shapes[0], np.result_type(*{values.dtype for values in value_arrays})
    )
    for mask, values in zip(masks, value_arrays):
        np.add.at(total.ravel(), np.flatnonzero(np.unpackbits(mask).view(bool)), values)
    return total


def _exclude_modules_from_gc() -> None:
    """Freeze long-lived objects so that the garbage collector skips them.

    Python workers run GC after each task, and scanning imported modules takes longer than the task.
    """
    if len(gc.get_objects()) > _MAX_GC_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def _register_materialized(df: DataFrame, folder: str) -> DataFrame:
    _materialized_paths[df] = folder
    if (folders := _scratch_dirs.get()) is not None:
        folders.append(folder)
    return df


def _delete_dir(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.resolve_path(spark, folder)
    fs.delete(hadoop_path, True)
