"""Reference implementations of the queries in plain DuckDB SQL.

The statements under ``sql/`` favour clarity over performance, and the tests compare each query's result
with its reference SQL. Approximate queries and models have no reference SQL.
"""

from importlib import resources

_SQL_DIR = resources.files("legwork.plans") / "sql"
_SHARED_CTES = "shared_terms"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_CTES)


def get_query_sql(query_name: str) -> str:
    """Return a query's complete SQL, which reads from views named after the input tables.

    A statement that overrides an input table can use the ``{shared_terms}`` placeholder to redefine the
    shared CTEs over the replacement rows.
    """
    return with_shared_ctes(
        _read_sql_file(query_name).replace(
            "{shared_terms}", _read_sql_file(_SHARED_CTES)
        )
    )


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``report`` and ``pair_km``, to a SQL statement."""
    return f"{_read_sql_file(_SHARED_CTES)}\nSELECT * FROM (\n{statement}\n)"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
