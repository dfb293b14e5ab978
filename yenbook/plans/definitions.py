"""Reference SQL definitions of the queries, in DuckDB's dialect.

They are written for clarity rather than scale, and the tests verify the Spark code against them. A definition
reads the input tables by name and may use another as a subquery by writing ``{{its_name}}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return the named definition as a single SQL statement, with referenced definitions inlined."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{definition(match[1])})", sql)
