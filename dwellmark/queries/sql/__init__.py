"""Reference implementations of the queries in plain DuckDB SQL.

The statements ignore scalability and use brute force wherever that is clearer, which makes them an
independent check on the Spark jobs. Each file is named after the query it implements. Its ``uses``
comment lists its dependencies: the files, here or in ``shared``, that it reads as tables.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Load a self-contained statement per query. Each reads views named after the landing zone sources."""
    return {
        path.stem: load_statement(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
