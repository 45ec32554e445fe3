"""Append-only logs of census reports and predictions, and queries for their latest records."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallycast.columns import (
    CHILDREN,
    CITY_ID,
    COUNT_COLUMNS,
    CENSUS_DATE,
    OBSERVATION_COLUMNS,
    PREDICTED,
    PREDICTION_LINEAGE_COLUMNS,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.operators.latest import latest_per_key
from tallycast.sources.catalog import columns_ddl

REPORT_SCHEMA = (
    f"report_id bigint, {SHELTER_ID} bigint, {CITY_ID} bigint, {CENSUS_DATE} date, {columns_ddl(COUNT_COLUMNS, 'bigint')}, "
    "received_at timestamp_ntz"
)
PREDICTION_LOG_SCHEMA = (
    f"prediction_id bigint, {SHELTER_ID} bigint, {CITY_ID} bigint, {CENSUS_DATE} date, {PREDICTED} bigint, "
    f"{CHILDREN} bigint, run_id bigint, written_at timestamp_ntz"
)

# Above this threshold, a shelter has far more reports than distinct dates.
SKEWED_REPORTS_THRESHOLD = 100_000

_MIN_REPORTS_PER_TASK = 20_000
_MAX_REPORTS_PER_TASK = 400_000
_SHELTER_GROUPS = 4096


def has_shelter_day() -> Column:
    return isnotnull(SHELTER_ID) & isnotnull(CENSUS_DATE)


def drop_null_shelters(rows: DataFrame) -> DataFrame:
    """Drop null shelter IDs and make the column non-nullable, saving a shuffle in feature builds."""
    return rows.filter(isnotnull(SHELTER_ID)).withColumn(
        SHELTER_ID, coalesce(SHELTER_ID, lit(0))
    )


def current_observations(
    reports: DataFrame,
    crowded_from: int = SKEWED_REPORTS_THRESHOLD,
    deal_by: Sequence[str] = (SHELTER_ID,),
) -> DataFrame:
    """Return the latest report for each shelter and date, ignoring reports missing either.

    Most dates have a single report, so map-side deduplication of all reports would hold a task's
    entire input in memory for no benefit. Instead, one Spark job counts the reports first, and only
    shelters with more than ``crowded_from`` reports are deduplicated up front. The rows are then
    repartitioned by ``deal_by`` into partitions of bounded size. Partitioning by shelter also lets
    any window over a series reuse the shuffle.
    """
    valid_df = reports.filter(has_shelter_day()).select(
        *OBSERVATION_COLUMNS, "report_id"
    )
    # Track skewed shelters by hash bucket to bound the size of the collected list.
    bucket = pmod(xxhash64(SHELTER_ID), lit(_SHELTER_GROUPS))
    report_count = col("count")
    num_reports, skewed_buckets = (
        valid_df.groupBy(SHELTER_ID)
        .count()
        .agg(
            coalesce(F.sum(least(report_count, lit(crowded_from))), lit(0)),
            collect_set(when(report_count > crowded_from, bucket)),
        )
        .first()
    )
    if skewed_buckets:
        deduped_df = latest_per_key(
            valid_df.filter(bucket.isin(skewed_buckets)),
            SHELTER_DATE_KEY,
            ["report_id"],
        )
        valid_df = valid_df.filter(~bucket.isin(skewed_buckets)).unionByName(deduped_df)
    parallelism = reports.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(parallelism, ceil(num_reports / _MIN_REPORTS_PER_TASK))
    num_partitions = max(
        2, target_parallelism, ceil(num_reports / _MAX_REPORTS_PER_TASK)
    )
    partitioned_df = drop_null_shelters(valid_df).repartition(num_partitions, *deal_by)
    return latest_per_key(partitioned_df, SHELTER_DATE_KEY, ["report_id"]).drop(
        "report_id"
    )


def latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest prediction for each shelter and date, with its prediction and run IDs."""
    predictions = log.select(
        *SHELTER_DATE_KEY, CITY_ID, PREDICTED, CHILDREN, *PREDICTION_LINEAGE_COLUMNS
    )
    return latest_per_key(predictions, SHELTER_DATE_KEY, ["prediction_id"])


def current_predictions(log: DataFrame) -> DataFrame:
    """Return the latest prediction for each shelter and date, without lineage columns."""
    return latest_predictions(log).drop(*PREDICTION_LINEAGE_COLUMNS)


def latest_predictions_by_run(log: DataFrame) -> DataFrame:
    """Return each run's latest prediction per shelter and date, even if another run wrote later."""
    key_cols = ("run_id", *SHELTER_DATE_KEY)
    predictions = log.filter(isnotnull("run_id")).select(
        *key_cols, PREDICTED, CHILDREN, "prediction_id"
    )
    return latest_per_key(predictions, key_cols, ["prediction_id"]).drop(
        "prediction_id"
    )
