"""Helpers for building SQL expression strings.

Each ``Column`` operation costs about a dozen Py4J calls. Expressions over many columns or
fitted constants are therefore built as SQL strings, which need only one call.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a value as a SQL double without losing precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def cast_exprs(names: Iterable[str], data_type: str) -> list[str]:
    """Build expressions that cast each column to ``data_type`` and keep its name."""
    return [f"CAST({name} AS {data_type}) AS {name}" for name in map(quoted, names)]
