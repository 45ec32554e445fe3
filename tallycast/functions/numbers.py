"""Parsers for numbers from spreadsheets and web services: ``1204``, ``"1,204"``, `` 1204.0 ``.

The parsers return null for other input and never raise, so Spark may evaluate them in any order.
They validate against a regex first because a bare cast also accepts ``1d``, ``1e3`` and ``NaN``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    rint,
    shiftright,
    trim,
    when,
)

# A plain decimal whose integer part (capture group 1) is exactly representable as a double.
_DECIMAL_PATTERN = r"\A(-?[0-9]{1,15})(?:\.[0-9]+)?\z"


def _strip_formatting(text: Column | str) -> Column:
    return trim(replace(replace(text, lit('"')), lit(",")))


def is_blank(text: Column | str) -> Column:
    """Return true if ``text`` is null or contains nothing but quotes, commas and spaces."""
    return coalesce(_strip_formatting(text), lit("")) == ""


def is_junk(text: Column | str) -> Column:
    """Return true if ``text`` is neither blank nor a valid number."""
    return isnotnull(text) & ~_strip_formatting(text).rlike(rf"\A\z|{_DECIMAL_PATTERN}")


def parse_decimal(text: Column | str) -> Column:
    """Parse ``text`` as a double."""
    return regexp_extract(_strip_formatting(text), _DECIMAL_PATTERN, 0).try_cast(
        "double"
    )


def parse_count(text: Column | str) -> Column:
    """Parse ``text`` as a bigint, truncating any fractional part."""
    return regexp_extract(_strip_formatting(text), _DECIMAL_PATTERN, 1).try_cast(
        "bigint"
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate through aggregates."""
    return when(F.abs(value) < float("inf"), value)


def round_to_count(score: Column | str) -> Column:
    """Round to the nearest integer, using half-even rounding to avoid bias."""
    return rint(score).cast("bigint")


def sorted_median(sorted_values: Column | str) -> Column:
    """Return the median of a sorted, non-empty numeric array."""
    size = F.size(sorted_values)
    lower_idx = shiftright(size - 1, 1)
    upper_idx = shiftright(size, 1)
    return get(sorted_values, lower_idx) / 2 + get(sorted_values, upper_idx) / 2
