"""Reference implementations of the queries in DuckDB SQL over the input tables.

The statements implement the rules literally, without optimization, and the tests validate the Spark jobs
against them. Each file is named after the result it computes. If it reads other statements as tables, its
first line declares those dependencies: ``-- uses: degrees, degree_p99``.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the executable SQL for ``name``, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql_file(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql_file(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep.strip())
        ),
        name,
    ]
