"""Row-wise column expressions, all evaluated in the JVM."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, floor, lit, rint, split, try_divide, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: ColumnOrName) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so two bounds suffice."""
    value = as_column(col)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col), as_column(col))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return condition.eqNullSafe(True).cast("int")


def db_to_linear(decibels: ColumnOrName) -> Column:
    """Convert decibels to a linear sound pressure ratio."""
    return F.pow(lit(10.0), as_column(decibels) / 20)


def count_delimited(text: ColumnOrName, sep: str = ",") -> Column:
    """Count the ``sep``-delimited fields in a string, including empty ones."""
    return array_size(split(text, re.escape(sep)))


def round_half_even(col: ColumnOrName, digits: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back."""
    scale = 10.0**digits
    return rint(as_column(col) * scale) / scale


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is 0.

    Dividing by ``abs(base)`` keeps an increase positive for negative bases, such as decibels.
    """
    return try_divide(100 * (as_column(value) - as_column(base)), F.abs(base))


def bin_index(scaled: Column, bins: int | None = None) -> Column:
    """Floor ``scaled`` and, if ``bins`` is given, clamp it to [0, bins - 1]. Preserves nulls."""
    index = floor(scaled)
    if bins is not None:
        index = when(index < 0, 0).when(index >= bins, bins - 1).otherwise(index)
    return index.try_cast("int")


def band(col: ColumnOrName, edges: Sequence, names: Sequence) -> Column:
    """Return the name of the band containing the value. Lower edges are inclusive.

    ``edges`` are the ascending boundaries between bands, so ``len(names) == len(edges) + 1``.
    """
    value = as_column(col)
    result = when(value.isNull(), None)
    for edge, name in zip(edges, names[:-1], strict=True):
        result = result.when(value < edge, name)
    return result.otherwise(names[-1])
