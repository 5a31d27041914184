"""Aggregate expressions. Each has a small, mergeable state, so Spark combines it map-side."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    percentile,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from trackcast.functions.scalar import ColumnOrName, as_column


def share(condition: Column) -> Column:
    """Return the fraction of rows where the condition is true, ignoring nulls."""
    return avg(condition.cast("int"))


def is_non_constant(col: ColumnOrName) -> Column:
    """Check whether values differ. Rounding can give a constant column a nonzero variance."""
    return F.min(col) < F.max(col)


def score_quantile(score: ColumnOrName, probability: float) -> Column:
    """Return the exact, interpolated quantile of a low-cardinality column, such as a 0-100 score.

    The state holds one counter per distinct value. For continuous columns, whose cardinality
    grows with the table, use :mod:`trackcast.operators.quantiles`.
    """
    return percentile(score, probability)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return Pearson's r over non-null pairs, or null if either column is constant across them."""
    both_present = as_column(x).isNotNull() & as_column(y).isNotNull()
    x = when(both_present, as_column(x))
    y = when(both_present, as_column(y))
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), r)


def bias(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the mean signed error. Positive values indicate overprediction."""
    return avg(_prediction_error(label, prediction))


def mae(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(_prediction_error(label, prediction)))


def r2(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return R-squared. A constant label scores 1 if predicted exactly, otherwise 0."""
    error = _prediction_error(label, prediction)
    mse = avg(error * error)
    return when(is_non_constant(label), 1 - try_divide(mse, var_pop(label))).otherwise(
        (mse == 0).cast("double")
    )


def _prediction_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    return as_column(prediction).cast("double") - as_column(label)
