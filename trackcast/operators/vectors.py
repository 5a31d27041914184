"""Feature vector assembly and deterministic partitioning for MLlib training data."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from trackcast.functions.sql_text import number, quoted
from trackcast.workspace import MAX_PARALLEL_JOBS, materialize

# MLlib rejects NaN. This exceeds every finite float32, so a tree split can isolate missing values.
MISSING_SENTINEL = 1e39

_SMALL_PARTITION_ROWS = 20_000
_FULL_PARTITION_ROWS = 1_000_000


def feature_array(cols: Sequence[str]) -> Column:
    """Assemble an array of doubles, replacing null and non-finite values with ``MISSING_SENTINEL``.

    Values are first cast to single precision to mask rounding noise from upstream aggregations.
    """
    float_exprs = [f"float({quoted(name)})" for name in cols]
    sentinel = number(MISSING_SENTINEL)
    values = [
        f"IF(abs({value}) < {sentinel}, {value}, {sentinel})" for value in float_exprs
    ]
    return expr(f"array({', '.join(values)})")


def feature_vector(cols: Sequence[str]) -> Column:
    return array_to_vector(feature_array(cols))


def laid_out(df: DataFrame, n_rows: int, id_col: str, *columns: Column) -> DataFrame:
    """Select ``columns`` and ``_row``, a hash of the id, then repartition and sort by ``_row``.

    MLlib's random sampling depends on partition and row order, so this layout makes fits
    reproducible across clusters and task retries. Every partition sends partial aggregates on each
    iteration, so the partition count grows only with sqrt(n_rows) until partitions reach full size.
    """
    n_partitions = max(
        math.sqrt(n_rows / _SMALL_PARTITION_ROWS), n_rows / _FULL_PARTITION_ROWS, 1
    )
    hashed = df.select(xxhash64(id_col).alias("_row"), *columns)
    return hashed.repartition(int(n_partitions), "_row").sortWithinPartitions("_row")


def fixed_layout(
    df: DataFrame, n_rows: int, id_col: str, *columns: Column
) -> DataFrame:
    """Materialize the result of :func:`laid_out` for reuse by multiple consumers."""
    return materialize(laid_out(df, n_rows, id_col, *columns))


def max_concurrent_fits(df: DataFrame) -> int:
    """Return the number of concurrent fits on a materialized ``df`` needed to saturate all cores.

    Higher concurrency would only use more memory.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(math.ceil(2 * cores / df.rdd.getNumPartitions()), MAX_PARALLEL_JOBS)
