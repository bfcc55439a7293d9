"""DuckDB SQL reference queries that specify each job's expected output.

The queries live in a `sql` directory next to the code they describe, and the tests check that both
give the same results. A query declares its dependencies with a `-- uses: a, b` line.
Wide decimals are cast to double via text, the only conversion that DuckDB rounds correctly.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _SQL_FILES


def _collect_statements(name: str, statements: dict[str, str]) -> dict[str, str]:
    """Add a statement and its transitive dependencies to `statements` in topological order."""
    if name not in statements:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(","):
                _collect_statements(dependency.strip(), statements)
        statements[name] = sql
    return statements


def build_spec_sql(name: str) -> str:
    """Build a self-contained query that expects each input table as a view of the same name."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_statements(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
