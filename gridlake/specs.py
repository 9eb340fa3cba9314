"""Reference SQL queries for validating job output with DuckDB.

Each query is named after its job and stored in the ``sql`` folder next to the job's module. It
reads the source tables by name and may use the shared CTEs in ``tables/sql/terms.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to make ``query`` self-contained."""
    ctes = (files("gridlake.tables") / "sql" / "terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"


def get_job_sql(job: Callable) -> str | None:
    """Return the self-contained reference query for ``job``, or None if SQL cannot express it."""
    package = job.__module__.rpartition(".")[0] or __package__
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
