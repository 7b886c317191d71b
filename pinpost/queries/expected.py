"""Reference DuckDB SQL that tests use to compute each query's expected results.

The statements favour simplicity over scalability, and so share no logic with the Spark code.
A ``{{name}}`` placeholder expands to the shared fragment in ``sql/parts/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def expected_sql(name: str) -> str:
    """Return a query's fully expanded reference SQL, which refers to input tables by name."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: expected_sql(f"parts/{match[1]}"), template
    )
