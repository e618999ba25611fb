"""Reference SQL definitions of job results.

The `sql` directory next to a job's code contains one DuckDB query per result, written against the
source tables. The queries are executable documentation: tests compare each job with its query.
A `-- uses: a, b` line declares dependencies on other queries, which can then be read as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def definition(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined as CTEs."""
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(statement)
        for dependency in line.split(", ")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{dependency} AS (\n{definition(dependency)})" for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
