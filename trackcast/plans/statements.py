"""Independent reference SQL stored alongside each job, used for tests and documentation."""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(job: Callable) -> str | None:
    """Return the DuckDB query equivalent to ``job`` over the input tables, or None if absent."""
    sql_path = Path(inspect.getfile(inspect.unwrap(job))).with_name(
        f"{job.__name__}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
