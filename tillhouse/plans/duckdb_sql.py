"""DuckDB reference queries that the tests compare job results against.

``sql/<job>.sql`` holds one job's query. It may reference relations in ``sql/shared`` by file name.
"""

import re
from functools import cache
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load a self-contained reference query for each job that has one."""
    return {
        job: with_shared_relations(query)
        for job, query in _read_sql_files("sql").items()
    }


def with_shared_relations(query: str) -> str:
    """Prepend the shared relations that a query references as CTEs."""
    shared = _read_sql_files("sql/shared")
    referenced = [
        name for name in shared if re.search(rf"\b(?:FROM|JOIN) {name}\b", query)
    ]
    if not referenced:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{with_shared_relations(shared[name])})" for name in referenced
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    sql_files = (
        file for file in (files(__package__) / folder).iterdir() if file.is_file()
    )
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text("utf-8"))
            for file in sql_files
        )
    )
