"""Reference DuckDB SQL queries over the input tables. The tests use them as the expected results of some jobs.

The queries live in the ``sql`` folders next to the jobs and favour obvious correctness over scalability.
A query declares its dependencies on other queries in a ``-- uses:`` line.
"""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Return the SQL in ``<name>.sql``, with its dependencies inlined as CTEs."""
    batch_path, streaming_path = (
        resources.files(__package__) / subpackage / "sql" / f"{name}.sql"
        for subpackage in ("plans", "streaming")
    )
    sql = (batch_path if batch_path.is_file() else streaming_path).read_text()
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_statement(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
