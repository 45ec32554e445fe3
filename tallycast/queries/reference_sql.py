"""Reference SQL in the DuckDB dialect, used to validate query results.

Each statement is stored in ``sql/<name>.sql`` and reads the archived tables by name. An ``$other``
placeholder expands to the statement in ``sql/other.sql``.
"""

import re
from importlib.resources import files

_FOLDER = files("tallycast.queries") / "sql"


def has_reference_sql(name: str) -> bool:
    return (_FOLDER / f"{name}.sql").is_file()


def reference_sql(name: str) -> str:
    """Return a self-contained SQL statement with its dependencies inlined as subqueries."""
    template = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{reference_sql(match[1])})", template
    )
