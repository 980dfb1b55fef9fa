"""Reference queries in plain DuckDB SQL, used to verify the Spark results independently.

Each statement lives in the ``sql`` folder next to its query and implements the definition directly,
without optimizing for scale. It reads the data folder's tables by name and may use any relation
defined in ``common.sql``.
"""

from importlib import resources


def build_statement(package: str, query_name: str) -> str:
    """Return the complete SQL for the query function ``query_name`` in ``package``."""
    common_sql = (
        resources.files("tillhouse").joinpath("common.sql").read_text(encoding="utf-8")
    )
    query_sql = (
        resources.files(package)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
    return f"{common_sql}\nSELECT * FROM (\n{query_sql})"
