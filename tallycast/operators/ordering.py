"""Row numbers and running totals, including for groups too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, spark_partition_id, zeroifnull

from tallycast.runtime import materialize
from tallycast.series import SHELTER_SERIES, SeriesSpec

BLOCK = "_block"


def with_position(df: DataFrame, spec: SeriesSpec = SHELTER_SERIES) -> DataFrame:
    """Add ``position``, the zero-based row number within each series in date order."""
    return df.withColumn("position", row_number().over(spec.in_day_order()) - 1)


def range_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly by ``order_cols`` and add the partition ID as ``BLOCK``.

    Each action resamples the range boundaries, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_cols).withColumn(BLOCK, spark_partition_id())


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` for each column in ``value_cols``.

    The first is the cumulative sum within the group, including rows tied on ``order_cols``; the
    second is the group total. Range partitions are summed in parallel and then offset by the
    totals of the preceding partitions, so only one row per partition is processed sequentially.
    ``group_cols`` must not contain nulls.
    """
    partitioned = materialize(range_blocks(df, [*group_cols, *order_cols]))
    partition_keys = [*group_cols, BLOCK]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_so_far")
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_cols)
    cumulative_sums = {
        f"{name}_so_far": zeroifnull(f"{name}_so_far")
        + F.sum(name).over(partition_window)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(cumulative_sums)
        .drop(BLOCK)
    )
