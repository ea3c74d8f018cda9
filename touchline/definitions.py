"""Reference SQL definitions of the reports.

Each report that can be expressed in SQL has a DuckDB query of the same name next to its code.
These queries favour readability over scalability, and the tests compare the Spark jobs to them.
"""

import sys
from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(report: Callable) -> str | None:
    """Return the report's query over views named after the input tables, or None if it has none."""
    sql_file = (
        files(sys.modules[report.__module__].__package__) / f"{report.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    shared_sql = (files("touchline.plans") / "current.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
