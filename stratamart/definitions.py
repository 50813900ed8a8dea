"""Reference SQL definitions of each job's output, written for DuckDB over the source tables.

Definitions live in the ``sql`` folder next to each job's code. They specify the correct result
without regard to scale, and the tests compare the Spark jobs against them. A
``-- uses: a, b as c`` directive includes other definitions as CTEs, either under their own name or
under an alias that shadows another table.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_definitions() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_find_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained statement for the named definition, with dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_read_sql(dep)})"
        for cte_name, dep in _resolve_dependencies(name, {}).items()
    ]
    if not ctes:
        return _read_sql(name)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_read_sql(name)})"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    """Add the transitive dependencies of ``name`` to ``resolved`` in topological order.

    ``resolved`` maps CTE names to definition names. Names that are already resolved are skipped,
    so an earlier ``as`` alias also applies to later entries.
    """
    for line in _read_sql(name).splitlines():
        for entry in (
            line.removeprefix(_USES_DIRECTIVE).split(",")
            if line.startswith(_USES_DIRECTIVE)
            else ()
        ):
            dep, _, alias = entry.strip().partition(" as ")
            if (alias or dep) not in resolved:
                _resolve_dependencies(dep, resolved)[alias or dep] = dep
    return resolved
