"""Reference SQL for validating query results against a second engine.

The specs are stored in each package's ``sql`` folder and target DuckDB, using views named after a snapshot's
datasets. They favour obvious correctness over performance. ``{{package/name}}`` includes another spec.
"""

import re
from importlib import resources


def load_sql_spec(path: str) -> str:
    """Load the SQL spec ``package/name``, recursively expanding its includes as subqueries."""
    package, name = path.split("/")
    sql = (
        resources.files(f"tillhouse.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text("utf-8")
    )
    return re.sub(
        r"\{\{(\w+/\w+)\}\}", lambda match: f"(\n{load_sql_spec(match[1])})", sql
    )
