"""Reference SQL definitions of the job outputs, stored in a ``sql`` folder in each package.

They are written for DuckDB over the input tables, for clarity rather than scale, and the tests compare each job with
its definition. A ``-- uses: a, b as c`` line declares dependencies on other files by name, with optional aliases.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named definition as a self-contained query."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as common table expressions."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(statement, dependencies)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _collect_dependencies(statement: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(statement):
        for reference in line.split(", "):
            name, _, alias = reference.partition(" as ")
            sql = _SQL_FILES[name].read_text(encoding="utf-8")
            _collect_dependencies(sql, dependencies)
            dependencies.setdefault(alias or name, sql)
