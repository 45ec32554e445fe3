"""Helpers for deriving column names from file headers and indicator labels."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

from tallycast.errors import SchemaError

# One or more consecutive word separators in a label.
_SEPARATOR_PATTERN = "[ ._-]+"


def normalize_header(header: str) -> str:
    """Convert ``Date of Census`` to ``date_of_census``, with one underscore per space."""
    return "_".join(header.lower().split(" "))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Helpers that touch every column of a wide table build SQL strings, because each ``Column`` call
    costs several JVM round trips, which add up in every micro-batch.
    """
    return "`" + name.replace("`", "``") + "`"


def sanitize_label(label: Column | str) -> Column:
    """Convert a label to a column name, e.g. ``Natl. Wage-Rate`` to ``natl_wage_rate``."""
    return regexp_replace(lower(label), _SEPARATOR_PATTERN, "_")


def column_names(labels: Iterable[str]) -> dict[str, str]:
    """Map labels, in sorted order, to column names. Raise ``SchemaError`` on a name collision."""
    name_to_label: dict[str, str] = {}
    for label in sorted(set(labels)):
        name = re.sub(_SEPARATOR_PATTERN, "_", label.lower())
        if name in name_to_label:
            raise SchemaError(
                f"Labels {name_to_label[name]!r} and {label!r} collide as {name!r}"
            )
        name_to_label[name] = label
    return {label: name for name, label in name_to_label.items()}
