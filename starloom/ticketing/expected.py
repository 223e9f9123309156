"""Expected job results, defined as DuckDB SQL queries over the snapshot's tables.

Each query is stored next to the job's module in a file named after the job, and may use the shared
CTEs in ``terms.sql``. The tests compare each job's output with the result of its query.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("terms.sql")


def expected_sql_path(job: Callable) -> Path:
    """Return the path of the job's reference query. Approximate and ML jobs have no such file."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def expected_sql(job: Callable) -> str:
    """Return the job's reference query with the shared CTEs prepended."""
    return with_shared_ctes(expected_sql_path(job).read_text("utf-8"))


def with_shared_ctes(query: str) -> str:
    return f"{_SHARED_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{query})"
