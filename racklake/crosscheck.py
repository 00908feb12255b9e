"""Reference implementations of the queries in DuckDB SQL, used to cross-check results.

Each ``<name>.sql`` file is stored next to the code it verifies and favours clarity over
scalability. It references input tables by name; the ``{{other}}`` placeholder expands to
``other.sql`` as a subquery.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_duckdb_sql(name: str) -> str:
    """Load the named SQL query and recursively expand its placeholders."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", template
    )
