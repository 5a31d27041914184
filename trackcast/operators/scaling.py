"""Feature scaling for numeric columns: standardization and quantile normalization."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    expr,
    stddev_pop,
    struct,
    when,
)

from trackcast.functions.aggregates import is_non_constant
from trackcast.functions.arrays import from_matrix, to_matrix, vector
from trackcast.functions.distributions import normal_quantile
from trackcast.functions.sql_text import number, quoted
from trackcast.operators.landmarks import compute_exact_quantiles
from trackcast.operators.sketches import approx_quantile_grid
from trackcast.workspace import parallel_map

# Probabilities are clipped this far from 0 and 1, which bounds normal scores to about +/-5.199.
PROBABILITY_MARGIN = 1e-7

# Whole-stage codegen supports at most 100 aggregation buffer fields, and each column needs seven.
_COLUMNS_PER_SCAN = 11


@dataclass(frozen=True)
class Scaler:
    """Standardizes columns by mean and population stddev. Constant columns get a scale of 1."""

    cols: list[str]
    means: list[float | None]
    scales: list[float]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "Scaler":
        def compute_moments(names: Sequence[str]) -> list[Row]:
            agg_exprs = [
                struct(
                    count("*"),
                    when(is_non_constant(value), avg(value)).otherwise(F.min(value)),
                    when(is_non_constant(value), stddev_pop(value)).otherwise(1.0),
                )
                for value in (col(quoted(name)).cast("double") for name in names)
            ]
            return list(df.agg(*agg_exprs).collect()[0])

        moments = parallel_map(
            df.sparkSession, compute_moments, batched(cols, _COLUMNS_PER_SCAN)
        )
        counts, means, scales = zip(*chain.from_iterable(moments))
        return cls(list(cols), list(means), list(scales), counts[0])

    def scaled(self) -> list[Column]:
        """Return each column's z-score expression; null if the column had no values at fit time."""
        return [
            expr(f"({quoted(name)} - {number(mean)}) * {number(1 / scale)}")
            for name, mean, scale in zip(self.cols, self.means, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(zip(self.cols, self.scaled())))


def standardize(
    df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Replace ``cols`` with z-scores, fitted on ``fit_on`` (``df`` by default)."""
    return Scaler.fit(fit_on or df, cols).transform(df)


@dataclass(frozen=True)
class QuantileMap:
    """Maps values to normal scores using each column's evenly spaced quantiles (``landmarks``)."""

    cols: list[str]
    landmarks: list[np.ndarray]

    @classmethod
    def fit(
        cls, df: DataFrame, cols: Sequence[str], n_quantiles: int = 1000
    ) -> "QuantileMap":
        """Fit exact quantiles, capped at a column's value count; none if it has fewer than two."""
        return cls(list(cols), compute_exact_quantiles(df, cols, n_quantiles))

    @classmethod
    def sketch(
        cls, df: DataFrame, cols: Sequence[str], n_quantiles: int = 1000
    ) -> "QuantileMap":
        """Fit approximate quantiles in a single pass, without shuffling the input rows."""
        grid = (
            approx_quantile_grid(df, cols, n_quantiles)
            .select("feature", "value")
            .toArrow()
        )
        features = grid["feature"].to_numpy()
        values = grid["value"].to_numpy()
        return cls(list(cols), [np.sort(values[features == name]) for name in cols])

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with normal scores. Missing and non-finite values become null."""
        landmarks = self.landmarks

        @arrow_udf("array<double>")
        def to_normal(rows: pa.Array) -> pa.Array:
            columns = to_matrix(rows, len(landmarks)).T
            return from_matrix(
                np.column_stack(list(map(_normal_scores, columns, landmarks)))
            )

        scores = {name: col("_scores")[index] for index, name in enumerate(self.cols)}
        scored = df.withColumn("_scores", to_normal(vector(self.cols)))
        return scored.withColumns(scores).drop("_scores")


def quantile_normalize(
    df: DataFrame,
    cols: Sequence[str],
    fit_on: DataFrame | None = None,
    n_quantiles: int = 1000,
) -> DataFrame:
    """Replace ``cols`` with normal scores, using the exact quantiles of ``fit_on`` or ``df``."""
    return QuantileMap.fit(fit_on or df, cols, n_quantiles).transform(df)


def _normal_scores(values: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    if not len(landmarks):
        return np.full(len(values), np.nan)
    last_pos = len(landmarks) - 1
    # Interpolate between quantiles. For tied quantiles, use the midpoint of their positions.
    position = np.interp(values, landmarks, np.arange(last_pos + 1))
    tie_start = np.searchsorted(landmarks, values)
    position = np.where(tie_start < position, (tie_start + position) / 2, position)
    position[values >= landmarks[-1]] = last_pos
    position[values <= landmarks[0]] = 0
    position[~np.isfinite(values)] = np.nan
    return normal_quantile(
        np.clip(position / last_pos, PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)
    )
