"""Load the DuckDB queries that define each job's expected result, independently of its Spark implementation."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared_sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_specification(job: Callable) -> str | None:
    """Load ``<job>.sql`` from the directory of the job's module, or return ``None`` if the file does not exist.

    A ``-- uses: a, b`` directive includes the named shared queries as CTEs. Each is resolved from the ``shared_sql``
    directory next to the SQL file, falling back to the ``shared_sql`` directory common to all jobs.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    shared_queries = {}
    _collect_shared_queries(
        statement, path.with_name(_SHARED_SQL_DIR.name), shared_queries
    )
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in shared_queries.items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement})" if shared_queries else statement
    )


def _collect_shared_queries(
    statement: str, local_sql_dir: Path, shared_queries: dict[str, str]
) -> None:
    for name in (
        name.strip()
        for line in _USES_PATTERN.findall(statement)
        for name in line.split(",")
    ):
        if name not in shared_queries:
            sql_dir = (
                local_sql_dir
                if (local_sql_dir / f"{name}.sql").exists()
                else _SHARED_SQL_DIR
            )
            query = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
            _collect_shared_queries(query, local_sql_dir, shared_queries)
            shared_queries[name] = query
