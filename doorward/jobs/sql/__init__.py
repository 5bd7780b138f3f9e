"""DuckDB SQL reference queries for each job, written against views named after the tables.

`NAME.sql` defines the expected result of the job of that name with its default parameters. The queries
favor clarity and correctness over performance, and the tests validate the Spark jobs against them.
"""

from importlib.resources import files

_SHARED_SQL_NAME = "shared_terms"


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement from the shared definitions and the job's query."""
    shared_sql, job_sql = (
        files(__name__).joinpath(f"{stem}.sql").read_text("utf-8")
        for stem in (_SHARED_SQL_NAME, name)
    )
    return f"{shared_sql}SELECT * FROM (\n{job_sql})"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    stems = {
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    }
    return sorted(stems - {_SHARED_SQL_NAME})
