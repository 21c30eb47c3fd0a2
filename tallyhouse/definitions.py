"""Reference SQL definitions of the queries, for validating results against a second engine.

Each ``sql/<name>.sql`` file sits next to the code it describes and contains one DuckDB ``SELECT``
over the four source tables. A ``-- uses: a, b`` line declares dependencies on other definitions.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_find_sql_files())


def load_definition(name: str) -> str:
    """Return the SQL statement for a definition, including its dependencies."""
    return with_dependencies(_find_sql_files()[name].read_text())


def with_dependencies(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in dependencies:
                    dependency_sql = _find_sql_files()[name].read_text()
                    collect_dependencies(dependency_sql)
                    dependencies[name] = dependency_sql

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
