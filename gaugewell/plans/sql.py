"""Reference SQL (DuckDB dialect) used to verify query results."""

import inspect
from collections.abc import Callable
from pathlib import Path

# CTEs shared by several statements, in dependency order: later entries may reference earlier ones.
_SHARED_CTES = (
    "decoded_messages",
    "judged_messages",
    "good_readings",
    "series_points",
    "stream_times",
    "faulty_readings",
)


def expected_result_sql(query: Callable) -> str | None:
    """Return the query's reference SQL as one statement over the dataset's tables, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.is_file():
        return None
    statement = sql_path.read_text(encoding="utf-8")
    for cte_name in reversed(_SHARED_CTES):
        if cte_name in statement:
            cte_sql = (
                Path(__file__).with_name(f"{cte_name}.sql").read_text(encoding="utf-8")
            )
            statement = (
                f"WITH {cte_name} AS (\n{cte_sql})\nSELECT * FROM (\n{statement})\n"
            )
    return statement
