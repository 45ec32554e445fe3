"""Deduplicate rows by key, keeping the latest record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallycast.functions.labels import quoted


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_cols`` for each key, preserving its nulls.

    Uses an aggregate instead of a window, so each task partially aggregates to one row per key
    before the shuffle, and even a key with billions of duplicates causes no skew.

    A single ordering column must not be null. With multiple ordering columns, nulls sort first.
    """
    value_cols = [quoted(name) for name in df.columns if name not in key_cols]
    if not value_cols:
        return df.distinct()
    order_expr = ", ".join(map(quoted, order_cols))
    if len(order_cols) == 1:
        # One aggregate per column keeps the buffer flat, allowing hash instead of sort aggregation.
        fields = ", ".join(
            f"max_by({col}, {order_expr}) AS {col}" for col in value_cols
        )
        latest_expr = f"struct({fields})"
    else:
        latest_expr = f"max_by(struct({', '.join(value_cols)}), struct({order_expr}))"
    columns = [
        quoted(name) if name in key_cols else f"_row.{quoted(name)}"
        for name in df.columns
    ]
    return (
        df.groupBy(*key_cols).agg(expr(f"{latest_expr} AS _row")).selectExpr(*columns)
    )
