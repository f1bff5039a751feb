"""Reference implementations of the queries in DuckDB SQL over the input tables.

The SQL favours clarity and correctness over speed, and the tests validate the Spark jobs against it. A file
whose first line is ``-- uses: a, b`` can reference ``a.sql`` and ``b.sql`` as CTEs named ``a`` and ``b``.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for the query."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def query_sql(name: str) -> str:
    """Build a self-contained SQL statement for the query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {name: sql}
