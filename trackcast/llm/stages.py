"""Run and checkpoint corpus stages so an interrupted run resumes after the last completed stage."""

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    count_distinct,
    lit,
    octet_length,
    xxhash64,
)

from trackcast.llm.queries import read_corpus_table
from trackcast.operators.columns import union_all
from trackcast.sources.store import VersionedFolder, read_table, write_table
from trackcast.workspace import tidy

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
    further_inputs: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Run the stages in order and return the input ``documents`` and each stage's output.

    Outputs are stored under ``checkpoint_dir``. A checkpoint is reused if the stage names up to it
    and the files of ``documents`` and ``further_inputs`` are unchanged. Rename a stage whenever its
    logic changes to invalidate its checkpoint.
    """
    docs = read_corpus_table(spark, data_dir)
    inputs = [
        docs,
        *[read_corpus_table(spark, data_dir, table) for table in further_inputs],
    ]
    lineage = list(map(_fingerprint_files, inputs))
    results = {"documents": docs}
    for name, stage in stages:
        lineage.append(name)
        path = f"{checkpoint_dir}/{name}-{hashlib.sha256(repr(lineage).encode()).hexdigest()[:16]}"
        if not VersionedFolder(spark, path).versions():
            _run_and_write_stage(stage, docs, data_dir, path)
        docs = results[name] = read_table(spark, path)
    return results


def stage_report(results: Mapping[str, DataFrame]) -> DataFrame:
    """Report each stage's ``position``, row count, distinct id count and text size in bytes."""
    return union_all(
        [
            docs.agg(
                lit(position).alias("position"),
                lit(name).alias("stage"),
                count("*").alias("n_rows"),
                count_distinct("doc_id").alias("n_ids"),
                coalesce(F.sum(octet_length("text")), lit(0)).alias("n_bytes"),
            )
            for position, (name, docs) in enumerate(results.items())
        ]
    )


@tidy
def _run_and_write_stage(
    stage: Stage, docs: DataFrame, data_dir: str, path: str
) -> DataFrame:
    return write_table(stage(docs.sparkSession, docs, data_dir), path)


def _fingerprint_files(table: DataFrame) -> int | None:
    """Hash a table's file paths, sizes and modification times without reading any data columns."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes = table.select(xxhash64(*metadata_cols).alias("file")).distinct()
    return file_hashes.agg(bit_xor("file")).first()[0]
