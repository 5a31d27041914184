"""Exact quantiles of many columns at once, without exploding to one row per value.

1. Each task sorts its data block by block and stores each column's distinct values and their
   counts as short sorted runs.
2. The first values of the runs are used to range-partition each column into slices of similar size.
3. The runs are split into segments and grouped by slice. Each slice uses its global offset to
   select the values at the target positions.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from trackcast.functions.sql_text import quoted
from trackcast.workspace import delete_intermediates, write_scratch

# Limits on how much data a task holds at once. These affect only speed and memory usage.
_BLOCK_VALUES = 8_000_000
_RUN_VALUES = 512
_RUNS_PER_SLICE = 2000

_RUN_DTYPE = np.dtype([("value", np.float64), ("copies", np.uint32)])


def compute_exact_quantiles(
    df: DataFrame, cols: Sequence[str], n_quantiles: int
) -> list[np.ndarray]:
    """Compute evenly spaced, linearly interpolated quantiles of each column's non-null values.

    A column gets at most as many quantiles as it has values, and none if it has fewer than two.
    """
    doubles_df = df.selectExpr(
        *[f"double({quoted(name)}) AS c{i}" for i, name in enumerate(cols)]
    )
    runs_df = write_scratch(
        doubles_df.mapInArrow(_build_sorted_runs, "col long, first double, run binary")
    )
    try:
        bounds = _estimate_slice_bounds(runs_df, len(cols))
        segments_df = _split_runs_by_slice(runs_df, bounds)
        sizes = [np.zeros(len(col_bounds) + 1, int) for col_bounds in bounds]
        for col, slice_id, size in (
            segments_df.groupBy("col", "slice").sum("size").collect()
        ):
            sizes[col][slice_id] = size
        positions = [_positions(col_sizes.sum(), n_quantiles) for col_sizes in sizes]
        values = _get_values_at_positions(
            segments_df, sizes, [np.union1d(low, high) for low, high, _ in positions]
        )
    finally:
        delete_intermediates(runs_df)

    def interpolate(col: int, low: int, high: int, fraction: float) -> float:
        return values[col, low] + (values[col, high] - values[col, low]) * float(
            fraction
        )

    return [
        np.sort([interpolate(col, *position) for position in zip(*col_positions)])
        for col, col_positions in enumerate(positions)
    ]


def _positions(n_values: int, n_quantiles: int) -> tuple[np.ndarray, ...]:
    """Return the lower index, upper index and interpolation fraction of each quantile."""
    count = min(n_values, n_quantiles) if n_values > 1 else 0
    n_intervals = max(count - 1, 1)
    low, remainder = np.divmod(np.arange(count) * (n_values - 1), n_intervals)
    return low, low + (remainder > 0), remainder / n_intervals


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_values = [], 0
    for batch in batches:
        buffer.append(batch)
        n_values += batch.num_rows * batch.num_columns
        if n_values >= _BLOCK_VALUES:
            yield pa.Table.from_batches(buffer)
            buffer, n_values = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        for col, column in enumerate(block.columns):
            # Adding zero normalizes -0.0 to 0.0.
            values, counts = np.unique(
                column.drop_null().to_numpy() + 0.0, return_counts=True
            )
            if not len(values):
                continue
            # Stagger the runs so that similar blocks do not all split at the same quantiles.
            starts = np.r_[
                0, 1 + zlib.crc32(values) % _RUN_VALUES : len(values) : _RUN_VALUES
            ]
            packed = np.asarray(np.rec.fromarrays([values, counts], dtype=_RUN_DTYPE))
            runs = [run.tobytes() for run in np.split(packed, starts[1:])]
            yield pa.record_batch(
                {"col": [col] * len(runs), "first": values[starts], "run": runs}
            )


def _estimate_slice_bounds(runs_df: DataFrame, n_cols: int) -> list[np.ndarray]:
    """Return each column's boundaries between slices. Approximate boundaries are sufficient."""
    by_column = runs_df.groupBy("col")
    run_counts = dict(by_column.count().collect())
    bounds = [np.empty(0)] * n_cols
    if max_splits := max(run_counts.values(), default=0) // _RUNS_PER_SLICE:
        probabilities = np.linspace(0, 1, max_splits + 2)[1:-1].tolist()
        for col, quantiles in by_column.agg(
            percentile_approx("first", probabilities, 100 * max_splits)
        ).collect():
            if n_splits := run_counts[col] // _RUNS_PER_SLICE:
                stride = (max_splits + 1) // (n_splits + 1)
                bounds[col] = np.unique(quantiles[stride - 1 :: stride])
    return bounds


def _split_runs_by_slice(runs_df: DataFrame, bounds: Sequence[np.ndarray]) -> DataFrame:
    """Split each ``run`` into one segment per ``slice``. A segment's ``size`` counts duplicates."""

    def split_run(col: int, packed: bytes) -> Iterator[dict]:
        run = np.frombuffer(packed, _RUN_DTYPE)
        first_slice, last_slice = (
            bounds[col].searchsorted(run["value"][[0, -1]], "right").tolist()
        )
        ends = run["value"].searchsorted(bounds[col][first_slice:last_slice]).tolist()
        for slice_id, (start, end) in enumerate(
            pairwise([0, *ends, len(run)]), first_slice
        ):
            if size := int(run["copies"][start:end].sum()):
                yield {
                    "col": col,
                    "slice": slice_id,
                    "size": size,
                    "run": run[start:end].tobytes(),
                }

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments_by_run = map(
                split_run, batch["col"].to_pylist(), batch["run"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [segment for segments in segments_by_run for segment in segments]
            )

    return runs_df.drop("first").mapInArrow(
        split_batches, "col long, slice long, size long, run binary"
    )


def _get_values_at_positions(
    segments_df: DataFrame, sizes: Sequence[np.ndarray], positions: Sequence[np.ndarray]
) -> dict[tuple[int, int], float]:
    """Return the values at ``positions`` in each sorted column, keyed by (column, position)."""

    def select_values(group: pa.Table) -> pa.Table:
        col = group["col"][0].as_py()
        slice_id = group["slice"][0].as_py()
        run = np.concatenate(
            [np.frombuffer(segment.as_buffer(), _RUN_DTYPE) for segment in group["run"]]
        )
        order = run["value"].argsort()
        offset = sizes[col][:slice_id].sum()
        ends = offset + run["copies"][order].cumsum(dtype=int)
        slice_positions = positions[col][
            (offset <= positions[col]) & (positions[col] < ends[-1])
        ]
        values = run["value"][order[ends.searchsorted(slice_positions, "right")]]
        return pa.table(
            {
                "col": np.full(len(slice_positions), col),
                "position": slice_positions,
                "value": values,
            }
        )

    slices = segments_df.groupBy("col", "slice")
    selected_df = slices.applyInArrow(
        select_values, "col long, position long, value double"
    )
    return {(col, position): value for col, position, value in selected_df.collect()}
