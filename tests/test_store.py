from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit
from tests.support import collect_sorted_rows
from trackcast import workspace
from trackcast.sources.keyed import DELETED, KeyedTable
from trackcast.sources.store import AppendTable, read_table, write_table


def inject_failure(df):
    return df.filter(assert_true(col(df.columns[0]).isNull()).isNull())


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    write_table(spark.range(2), path)
    with pytest.raises(PySparkException):
        write_table(inject_failure(spark.range(5)), path)
    assert collect_sorted_rows(read_table(spark, path)) == [(0,), (1,)]
    write_table(spark.range(1), path)
    assert collect_sorted_rows(read_table(spark, path)) == [(0,)]


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    assert collect_sorted_rows(table.read()) == []
    for version in (1, 2, 2):
        table.append(spark.range(version), version)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]


def test_keyed_table_preserves_history_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], part_rows=1)
    table.create(spark.createDataFrame([("a", 0), ("b", 0)], "key string, value int"))
    schema = f"key string, value int, {DELETED} boolean"
    commits = [
        [("a", 1, False), ("c", 1, False)],
        [("b", 2, True)],
        [("a", 3, True), ("b", 3, False)],
    ]
    for version, rows in [*enumerate(commits, 1), (3, [("z", 9, False)])]:
        table.commit(spark.createDataFrame(rows, schema), version)
    assert [
        dict(table.read(version).collect()) for version in range(table.version() + 1)
    ] == [
        {"a": 0, "b": 0},
        {"a": 1, "b": 0, "c": 1},
        {"a": 1, "c": 1},
        {"b": 3, "c": 1},
    ]
    assert dict(table.changed(3).collect()) == {"b": 3}


def test_keyed_table_limits_read_and_write_amplification_for_small_commits(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], part_rows=1_000)
    table.create(spark.range(10_000).withColumn("value", lit(0)))

    def count_rows_written(version):
        parquet_files = tmp_path.glob(f"commits/v{version:09d}-*/*/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in parquet_files)

    for version in range(1, 9):
        table.commit(
            spark.sql(f"SELECT id, {version} AS value FROM range({version})"), version
        )
        assert count_rows_written(version) == version
    matched_df = table.lookup(spark.range(3, 4))
    assert collect_sorted_rows(matched_df) == [(3, 8)]
    assert len({Path(file).parent.name for file in matched_df.inputFiles()}) == 1
    assert len(matched_df.inputFiles()) <= 4

    table.commit(spark.range(2_000, 10_000).withColumn("value", lit(9)), 9)
    assert count_rows_written(9) == 10_000
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 1_992),
        (8, 8),
        (9, 8_000),
    ]


def test_intermediates_are_checkpointed_to_shared_dir_until_deleted(spark):
    shared_dir = Path(workspace.get_shared_dir(spark))
    existing_paths = set(shared_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(3))
    (checkpoint_path,) = set(shared_dir.glob("*/rdd-*")) - existing_paths
    workspace.delete_intermediates(materialized_df)
    assert not checkpoint_path.exists()


def test_tidy_deletes_intermediates_and_keeps_result(spark):
    shared_dir = Path(workspace.get_shared_dir(spark))

    @workspace.tidy
    def job():
        steps = [workspace.materialize, workspace.write_scratch]
        materialized_df, scratch_df = workspace.parallel_map(
            spark, lambda step: step(spark.range(2)), steps
        )
        return workspace.write_scratch(materialized_df.union(scratch_df))

    existing_paths = {*shared_dir.glob("*/rdd-*"), *shared_dir.glob("*")}
    assert job().count() == 4
    assert (
        len({*shared_dir.glob("*/rdd-*"), *shared_dir.glob("*")} - existing_paths) == 1
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
