"""Test helpers for comparing results and reading tables without Spark."""

import math
import os
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from trackcast.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from trackcast.plans.songs import MODEL_INPUTS, NAME_COLUMNS
from trackcast.sources.schemas import SCHEMAS


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def large_table_settings(spark):
    """Force the large-table code paths: no broadcasts, salted hot keys, many shuffle partitions."""
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        HOT_KEY_ROWS_SETTING: "25",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def run_duckdb_query(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} is not {wanted}"


def collect_sorted_rows(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by value."""
    return _sorted_rows((df.select(*cols) if cols else df).toArrow())


def collect_column(df: DataFrame, col_name: str, order_by: str = "row_id") -> list:
    return [row[col_name] for row in df.orderBy(order_by).collect()]


def to_indexed_pandas(df: DataFrame, index: str | list[str] = "row_id") -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by ``index``, which must be unique."""
    return df.toArrow().to_pandas().set_index(index, verify_integrity=True).sort_index()


def read_valid_songs(folder: str, cols=(), table_name: str = "tracks") -> pd.DataFrame:
    """Read songs with non-null names and finite values in ``cols``, indexed by ``row_id``."""
    songs = pq.read_table(f"{folder}/{table_name}.parquet").to_pandas()
    float_values = songs.select_dtypes("float")
    songs[float_values.columns] = float_values.where(np.isfinite(float_values))
    songs = songs.dropna(subset=[*NAME_COLUMNS, *cols]).drop_duplicates("row_id")
    return songs.set_index("row_id").sort_index()


def read_complete_songs(folder: str) -> pd.DataFrame:
    return read_valid_songs(folder, [*MODEL_INPUTS, "popularity"]).astype(
        {"explicit": float}
    )


def standardize_pandas(
    values: pd.DataFrame, fit_on: pd.DataFrame | None = None
) -> pd.DataFrame:
    reference = values if fit_on is None else fit_on
    return (values - reference.mean()) / reference.std(ddof=0).where(
        reference.nunique() > 1, 1.0
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_key_indices = np.argsort(
        list(map(pa.types.is_floating, table.schema.types)), kind="stable"
    )
    rows = zip(*[values.to_pylist() for values in table.columns])
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
