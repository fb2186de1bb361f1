"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

A query that runs a job writes the job's outputs to a new folder under ``spark.checkpoint.dir`` and
returns the written data. To control the output location, call the job in ``firmfold.plans`` directly.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"
_INNERMOST_PLACEHOLDER = re.compile(r"\{\{(\w+)(?: ((?:(?!\{\{).)*?))?\}\}", re.DOTALL)


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL implementation."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def expand_sql_template(sql: str) -> str:
    """Strip comment lines from a SQL template and expand its placeholders.

    ``{{other}}`` expands to the named query or file in ``sql/parts``. With ``{{other argument}}``, the argument
    is substituted for ``<it>`` in that file.
    """
    sql = "\n".join(line for line in sql.splitlines() if not line.startswith("--"))
    while _INNERMOST_PLACEHOLDER.search(sql):
        sql = _INNERMOST_PLACEHOLDER.sub(
            lambda match: f"({expected_sql(*match.groups())})", sql
        )
    return sql


def expected_sql(name: str, argument: str | None = None) -> str:
    """Return the named query's reference DuckDB SQL over the input tables, written for clarity rather than speed."""
    sql_file = next(
        path
        for path in (_SQL_DIR / f"{name}.sql", _SQL_DIR / "parts" / f"{name}.sql")
        if path.is_file()
    )
    return expand_sql_template(
        sql_file.read_text(encoding="utf-8").replace("<it>", argument or "")
    )
