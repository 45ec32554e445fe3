"""Change detection for batches of new, late-arriving or corrected daily records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, lit, struct, when

from tallycast.operators.features import build_inputs_where
from tallycast.series import SeriesSpec

WAS_STORED = "was_stored"

CHANGE = "change"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


def diff_by_key(
    before: DataFrame,
    after: DataFrame,
    key_cols: Sequence[str],
    compared: Sequence[str],
) -> DataFrame:
    """Return one row per key in either table, with the columns of ``after`` and the change type.

    The value comparison is null-safe. For a deleted key, the other ``after`` columns are null.
    """
    old = before.select(*key_cols, struct(*compared).alias("_old"))
    new = after.withColumn("_present", lit(True))
    change_type = (
        when(isnull("_old"), INSERTED)
        .when(isnull("_present"), DELETED)
        .when(col("_old") == struct(*compared), UNCHANGED)
        .otherwise(UPDATED)
    )
    return new.join(old, list(key_cols), "full").select(
        *after.columns, change_type.alias(CHANGE)
    )


def batch_changes(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    compared: Sequence[str],
) -> DataFrame:
    """Return the key and change type of each row in ``batch`` if upserted into ``target``.

    The target is first semi-joined to the batch's keys, which needs no shuffle for a small batch.
    """
    matched = target.join(batch.select(*key_cols), list(key_cols), "left_semi")
    return diff_by_key(matched, batch, key_cols, compared).select(*key_cols, CHANGE)


def affected_rows(
    history: DataFrame,
    updates: DataFrame,
    indicators: DataFrame,
    spec: SeriesSpec,
    recency_cols: Sequence[str],
) -> DataFrame:
    """Merge ``updates`` into ``history`` and recompute features for every row that may change.

    An update replaces a stored row only if it is strictly greater in ``recency_cols``, so stale
    and replayed batches are no-ops. The result contains the applied updates, for which
    ``WAS_STORED`` is false, and the stored rows whose lag window includes one. Incomplete rows
    are included because they must be deleted from the feature table.
    """
    combined = history.withColumn(WAS_STORED, lit(True)).unionByName(
        updates.withColumn(WAS_STORED, lit(False))
    )
    # With at most two rows per day, deduplication and the lags share one shuffle and one sort.
    day = col(spec.day)
    series_window = spec.in_day_order()
    dedup_window = Window.partitionBy(*spec.keys).orderBy(
        day, *recency_cols, WAS_STORED
    )
    flagged = combined.withColumn(
        "_replaced", lead(day).over(dedup_window).eqNullSafe(day)
    )
    merged = flagged.filter(~col("_replaced")).drop("_replaced")
    last_updated_day = F.max(when(~col(WAS_STORED), day)).over(series_window)
    lookback_start = coalesce(
        lag(day, spec.depth).over(series_window), last_updated_day
    )
    return build_inputs_where(
        last_updated_day >= lookback_start, merged, indicators, spec
    )
