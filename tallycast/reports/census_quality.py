"""Census data quality checks: gaps, revisions, outliers and source reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallycast.columns import (
    CHILDREN,
    COUNT_COLUMNS,
    CENSUS_DATE,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.functions.metrics import class_counts
from tallycast.functions.numbers import sorted_median
from tallycast.operators.changes import (
    CHANGE,
    DELETED,
    INSERTED,
    UNCHANGED,
    UPDATED,
    diff_by_key,
)
from tallycast.operators.ordering import BLOCK, range_blocks
from tallycast.runtime import materialize
from tallycast.series import SHELTER_SERIES
from tallycast.sources.feed import LOADED, OUTCOMES
from tallycast.sources.logs import has_shelter_day


def find_gaps(reports: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Find date gaps in each series and count the missing days that the feed can backfill.

    Stored and feed dates share one row number sequence. The numbers skipped between two stored
    dates give the fillable days, which avoids a range join.
    """
    stored_dates = reports.filter(has_shelter_day()).select(
        *SHELTER_DATE_KEY, lit(True).alias("is_stored")
    )
    feed_dates = feed_records.select(*SHELTER_DATE_KEY, lit(False).alias("is_stored"))
    date_window = SHELTER_SERIES.in_day_order()
    previous_date = lag(CENSUS_DATE).over(date_window)
    return (
        stored_dates.unionByName(feed_dates)
        .groupBy(*SHELTER_DATE_KEY)
        .agg(F.max("is_stored").alias("is_stored"))
        .withColumn("number", row_number().over(date_window))
        .filter("is_stored")
        .select(
            SHELTER_ID,
            date_add(previous_date, 1).alias("gap_start"),
            date_sub(CENSUS_DATE, 1).alias("gap_end"),
            (datediff(CENSUS_DATE, previous_date) - 1).alias("missing_days"),
            (col("number") - lag("number").over(date_window) - 1).alias(
                "fillable_days"
            ),
        )
        .filter(col("missing_days") > 0)
    )


def summarize_revisions(
    reports: DataFrame,
    max_reports_per_task: int = 200_000,
    max_broadcast_keys: int = 500_000,
) -> DataFrame:
    """Return the shelter days reported more than once and how often their counts changed.

    Reports per shelter day are unbounded, so skewed keys are detected first. Regular keys are
    aggregated in a single shuffle and skewed keys in blocks. If there are too many skewed keys to
    broadcast, all keys are aggregated in blocks.
    """
    keys = list(SHELTER_DATE_KEY)
    valid_reports = reports.filter(has_shelter_day()).select(
        *keys, "report_id", *COUNT_COLUMNS, "received_at"
    )
    skewed_keys = materialize(
        valid_reports.groupBy(*keys).count().filter(col("count") > max_reports_per_task)
    )
    n_skewed_keys = skewed_keys.count()
    if n_skewed_keys == 0:
        summaries = _summarize_single_shuffle(valid_reports)
    elif n_skewed_keys > max_broadcast_keys:
        summaries = _summarize_in_blocks(valid_reports)
    else:
        regular, skewed = (
            valid_reports.join(broadcast(skewed_keys), keys, how)
            for how in ("anti", "semi")
        )
        summaries = _summarize_single_shuffle(regular).unionByName(
            _summarize_in_blocks(skewed)
        )
    return summaries.filter(col("n_reports") > 1).select(
        *keys,
        "n_reports",
        "n_changes",
        col(f"first.{CHILDREN}").alias("first_children"),
        col(f"final.{CHILDREN}").alias("final_children"),
        "first_received",
        "last_received",
    )


def _summarize_single_shuffle(reports: DataFrame) -> DataFrame:
    """Deduplicate and summarize reports in one shuffle, partitioned by shelter and date."""
    deduplicated = reports.repartition(*SHELTER_DATE_KEY).distinct()
    return _merge_segments(_to_segments(deduplicated), *SHELTER_DATE_KEY)


def _summarize_in_blocks(reports: DataFrame) -> DataFrame:
    """Summarize evenly sized blocks of reports, then merge each shelter day's blocks in order."""
    blocks = _to_segments(
        range_blocks(reports.distinct(), [*SHELTER_DATE_KEY, "report_id"])
    )
    return _merge_segments(
        _merge_segments(blocks, *SHELTER_DATE_KEY, BLOCK), *SHELTER_DATE_KEY
    )


def _to_segments(reports: DataFrame) -> DataFrame:
    """Convert each report to a single-report segment summary."""
    return reports.withColumns(
        {"n_reports": lit(1), "n_changes": lit(0)}
        | dict.fromkeys(("first", "final"), struct(*COUNT_COLUMNS))
        | dict.fromkeys(("first_received", "last_received"), col("received_at"))
    )


def _merge_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive segment summaries, adding a change at each boundary where counts differ."""
    previous_counts = lag("final").over(Window.partitionBy(*keys).orderBy("report_id"))
    return (
        segments.withColumn("changed", previous_counts != col("first"))
        .groupBy(*keys)
        .agg(
            F.min("report_id").alias("report_id"),
            F.sum("n_reports").alias("n_reports"),
            (F.sum("n_changes") + count_if("changed")).alias("n_changes"),
            min_by("first", "report_id").alias("first"),
            max_by("final", "report_id").alias("final"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
    )


def _sorted_once(values: Column) -> Column:
    """Sort an array. The one-row generator stops Spark from inlining the sort into each filter."""
    return explode(array(sort_array(values)))


def find_outliers(
    observations: DataFrame,
    half_window_days: int = 7,
    min_values: int = 5,
    tolerance: float = 6.0,
) -> DataFrame:
    """Find child counts over ``tolerance`` median absolute deviations from the rolling median.

    The deviation is floored at 1 so that small changes in a flat series are not flagged.
    """
    centered_window = SHELTER_SERIES.days_between(-half_window_days, half_window_days)
    median = col("local_median")
    abs_deviations = transform("ordered", lambda count: F.abs(count - median))
    threshold = tolerance * greatest("deviation", lit(1.0))
    return (
        observations.filter(isnotnull(CHILDREN))
        .withColumn("nearby", collect_list(CHILDREN).over(centered_window))
        .filter(size("nearby") >= min_values)
        .withColumn("ordered", _sorted_once(col("nearby")))
        .withColumn("local_median", sorted_median("ordered"))
        .filter(F.abs(col(CHILDREN) - median) > tolerance)
        .withColumn("distances", _sorted_once(abs_deviations))
        .withColumn("deviation", sorted_median("distances"))
        .filter(F.abs(col(CHILDREN) - median) > threshold)
        .select(*SHELTER_DATE_KEY, CHILDREN, "local_median", "deviation")
    )


def reconcile(downloaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Diff a fresh download against the stored records and summarize the result per shelter."""
    change = col(CHANGE)
    return (
        diff_by_key(stored, downloaded, SHELTER_DATE_KEY, COUNT_COLUMNS)
        .groupBy(SHELTER_ID)
        .agg(
            count_if(change == INSERTED).alias("only_export"),
            count_if(change == DELETED).alias("only_store"),
            count_if(change == UNCHANGED).alias("equal_days"),
            count_if(change == UPDATED).alias("differing_days"),
            F.min(when(change == UPDATED, col(CENSUS_DATE))).alias("first_difference"),
        )
    )


def fetch_outcomes(parsed_responses: DataFrame) -> DataFrame:
    """Count fetches by outcome, and shelters with no data loaded, for each requested date."""
    outcomes = lit(list(OUTCOMES))
    best_outcome_rank = F.max(array_position(outcomes, col("outcome"))).cast("int")
    by_shelter = (
        parsed_responses.groupBy("requested_date", SHELTER_ID, "fetch_id")
        .agg(element_at(outcomes, best_outcome_rank).alias("outcome"))
        .groupBy("requested_date", SHELTER_ID)
        .agg(F.count("*").alias("n_fetches"), *class_counts(col("outcome"), *OUTCOMES))
    )
    return by_shelter.groupBy("requested_date").agg(
        *(F.sum(name).alias(name) for name in ("n_fetches", *OUTCOMES)),
        F.count(SHELTER_ID).alias("n_shelters"),
        F.count(when(col(LOADED) == 0, col(SHELTER_ID))).alias("unserved_shelters"),
    )
