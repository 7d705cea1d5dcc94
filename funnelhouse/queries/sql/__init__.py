"""Independent reference implementations of the queries in DuckDB SQL.

`<query>.sql` implements the query of that name over views named after the tables.
`parts/<name>.sql` are shared subqueries; `load_statements` prepends them as CTEs to the
statements that reference them.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Load a self-contained SQL statement for each query that has one."""
    ctes = _read_sql_files(files(__name__) / "parts")
    return {
        name: _prepend_ctes(sql, ctes)
        for name, sql in _read_sql_files(files(__name__)).items()
    }


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (f for f in folder.iterdir() if f.name.endswith(".sql")), key=lambda f: f.name
    )
    return {
        f.name.removesuffix(".sql"): f.read_text(encoding="utf-8") for f in sql_files
    }


def _prepend_ctes(sql: str, ctes: dict[str, str]) -> str:
    definitions = [
        f"{name} AS (\n{ctes[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql, ctes))
    ]
    if not definitions:
        return sql
    return "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(definitions), sql)


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> list[str]:
    """Return the names of the CTEs that `sql` transitively references, in dependency order."""
    referenced = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in ctes
    ]
    return [
        dep
        for name in referenced
        for dep in [*_resolve_dependencies(ctes[name], ctes), name]
    ]
