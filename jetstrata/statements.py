"""Reference SQL queries that define the jobs' expected results.

Each job with an exact result has a `.sql` file of the same name next to its code. The queries are
written for DuckDB and favour clarity over scale. Tests compare each job's output with its query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_INPUTS_PATH = Path(__file__).parent / "plans" / "inputs.sql"


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference query over the source tables, or None if it has no SQL file."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as `clean` and `carriers`, to a query."""
    return f"WITH\n{_SHARED_INPUTS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
