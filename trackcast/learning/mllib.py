"""Shared helpers for fitting and applying MLlib regressors."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    bool_and,
    col,
    expr,
    lit,
    nullif,
    posexplode,
    rint,
    stddev_pop,
    when,
)

from trackcast.functions.arrays import to_matrix
from trackcast.functions.sql_text import number
from trackcast.operators.columns import drop_incomplete
from trackcast.operators.vectors import (
    MISSING_SENTINEL,
    feature_array,
    feature_vector,
    fixed_layout,
)
from trackcast.workspace import delete_intermediates

FEATURES = "_features"
TARGET = "_target"
OUTPUT = "_output"
HELD_BACK = "_held_back"
COLUMN_PARAMS = {"featuresCol": FEATURES, "labelCol": TARGET, "predictionCol": OUTPUT}

# An integer feature spanning at most ``MAX_BINS`` values is assumed categorical, e.g. a genre code.
DEFAULT_BINS, MAX_BINS = 32, 255
_MIN_BINNING_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class FeatureStats:
    """Summary statistics for a column. ``codes`` is its range size, or 0 if not categorical."""

    lowest: float | None = None
    highest: float | None = None
    mean: float | None = None
    deviation: float | None = None
    codes: int = 0


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``rows`` with the features as array ``_inputs``, and the label as ``TARGET``."""

    rows: DataFrame
    n_rows: int
    features: list[FeatureStats]
    label: FeatureStats

    @property
    def bins(self) -> int:
        """The bin count per feature, large enough to give each categorical value its own bin."""
        return max(DEFAULT_BINS, *[feature.codes for feature in self.features])

    def vectors(self, inputs: Column | None = None) -> DataFrame:
        """Return the rows with a ``FEATURES`` vector from ``inputs``, by default ``_inputs``."""
        return self.rows.withColumn(
            FEATURES, array_to_vector(col("_inputs") if inputs is None else inputs)
        )


@contextmanager
def training_set(
    train: DataFrame, features: Sequence[str], label: str, id_col: str
) -> Iterator[TrainingSet]:
    """Materialize the labelled rows of ``train`` for the duration of the context."""
    labelled_df = drop_incomplete(train, [label])
    n_rows = labelled_df.count()
    target = col(label).cast("double").alias(TARGET)
    df = fixed_layout(
        labelled_df, n_rows, id_col, feature_array(features).alias("_inputs"), target
    )
    try:
        *feature_stats, label_stats = _compute_feature_stats(df) or [FeatureStats()] * (
            len(features) + 1
        )
        yield TrainingSet(df, n_rows, feature_stats, label_stats)
    finally:
        delete_intermediates(df)


def with_predictions(
    df: DataFrame, features: Sequence[str], models: Sequence[RegressionModel], out: str
) -> DataFrame:
    """Add an array of all models' predictions as a projection. Nulls are treated as high values."""
    names = [f"{OUTPUT}{index}" for index in range(len(models))]
    scored_df = df.withColumn(FEATURES, feature_vector(features))
    for model, name in zip(models, names):
        scored_df = model.transform(scored_df, {model.predictionCol: name})
    return scored_df.withColumn(out, array(*names).cast("array<double>")).drop(
        FEATURES, *names
    )


def weighted_sum(array_col: str, weights: Sequence[float]) -> Column:
    """Return the weighted sum of the first ``len(weights)`` elements of an array column."""
    terms = [
        f"{number(weight)} * {array_col}[{index}]"
        for index, weight in enumerate(weights)
    ]
    return expr(" + ".join([number(0), *terms]))


def split_candidates(
    df: DataFrame, n_features: int, bins: int, seed: int
) -> list[np.ndarray]:
    """Return the candidate thresholds that MLlib's trees would use for each feature of ``_inputs``.

    Like MLlib, this estimates them from a sample of about ``max(bins ** 2, 10_000)`` rows.
    """
    spark = df.sparkSession
    inputs = df.select("_inputs")
    n_rows = df.count()
    fraction = min(max(bins**2, _MIN_BINNING_SAMPLE_ROWS) / n_rows, 1.0)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_rdd = inputs._jdf.javaRDD().sample(False, fraction, sample_seed)
        inputs = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, inputs._jdf.schema()),
            spark,
        )
    columns = to_matrix(inputs.toArrow()["_inputs"], n_features).T
    return [
        _equal_frequency_thresholds(column, fraction * n_rows, min(bins, n_rows))
        for column in columns
    ]


def _equal_frequency_thresholds(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Return midpoints for equal-frequency bins, zero-padding the sample to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 1e-9:
        index = values.searchsorted(0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    thresholds = []
    target = expected_size / bins
    cumulative = counts.cumsum().tolist()
    for midpoint, before, after in zip(midpoints, cumulative, cumulative[1:]):
        if abs(before - target) < abs(after - target):
            thresholds.append(midpoint)
            target += expected_size / bins
    return np.array(thresholds)


def _compute_feature_stats(df: DataFrame) -> list[FeatureStats]:
    value = nullif("col", lit(MISSING_SENTINEL))
    span = F.max(value) - F.min(value) + 1
    n_codes = when(bool_and(value == rint(value)) & (span <= MAX_BINS), span).otherwise(
        0
    )
    stats_df = (
        df.select(posexplode(array_append("_inputs", col(TARGET))))
        .groupBy("pos")
        .agg(
            F.min(value),
            F.max(value),
            avg(value),
            stddev_pop(value).cast("float"),
            n_codes.cast("int"),
        )
    )
    return [FeatureStats(*stats) for _, *stats in sorted(stats_df.collect())]
