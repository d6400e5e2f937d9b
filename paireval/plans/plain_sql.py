"""Reference implementations of the jobs in plain DuckDB SQL, not optimised for scale.

Each SQL file is named after its job, sits next to the job's module, and may use the shared
definitions in ``definitions.sql``. The tests compare each job's output with its reference query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return the job's full query over views named after the tables, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        prepend_shared_definitions(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_shared_definitions(query: str) -> str:
    """Return the query prefixed with the shared definitions from ``definitions.sql``."""
    definitions = (
        Path(__file__).with_name("definitions.sql").read_text(encoding="utf-8")
    )
    return f"{definitions}SELECT * FROM (\n{query})"
