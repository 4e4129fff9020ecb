"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per result. They are written for clarity rather
than scale, and the tests validate the Spark jobs against them. A file declares its dependencies on other
results with a line such as ``-- uses: silver_sales_clean, silver_customers_clean``.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def load_definition(name: str) -> str:
    """Return a self-contained SQL statement that computes ``name`` from the raw tables."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    dependencies: dict[str, str] = {}
    _gather(statement, dependencies)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _gather(statement: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            if name not in dependencies:
                sql = _SQL_FILES[name].read_text(encoding="utf-8")
                _gather(sql, dependencies)
                dependencies[name] = sql
