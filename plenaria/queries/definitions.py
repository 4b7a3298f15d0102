"""Loader for the DuckDB SQL reference implementations of the queries in the ``sql`` directory.

The statements share no code with the Spark queries, so the two can be cross-checked. They favour
clarity over performance, and some compare all pairs of rows, so use them on small tables only. They
read the input tables as views. A ``-- uses: a, b`` directive on the first line declares other
statements as dependencies, which can then be referenced as tables.
"""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Return the reference SQL for the query ``name`` with its dependencies inlined."""
    return expand_dependencies(_read_sql(name))


def expand_dependencies(statement: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions (CTEs)."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        first_line = sql.lstrip().partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for name in (
                first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            ):
                if name not in dependencies:
                    collect_dependencies(_read_sql(name))
                    dependencies[name] = _read_sql(name)

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
