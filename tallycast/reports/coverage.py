"""Feature and prediction coverage reports, including the reasons rows were dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    year,
)

from tallycast.columns import (
    CITY_ID,
    COUNT_COLUMNS,
    CENSUS_DATE,
    INDICATORS,
    JOIN_YEAR,
    PREDICTED,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.functions.metrics import class_counts
from tallycast.operators.changes import CHANGE, DELETED, INSERTED, UPDATED, diff_by_key
from tallycast.operators.features import all_not_null, with_inputs
from tallycast.operators.ordering import with_position
from tallycast.series import SHELTER_SERIES
from tallycast.sources.logs import current_observations, has_shelter_day

# A theta sketch of 2^14 hashes is exact up to that many values, and within about 0.8% beyond.
_SKETCH_BITS = 14


def dropped_rows_by_reason(reports: DataFrame, indicators: DataFrame) -> DataFrame:
    """Count observations dropped from the feature table, by shelter and first matching reason."""
    reasons = {
        "warm_up": col("position") < SHELTER_SERIES.depth,
        "no_indicator": ~all_not_null(INDICATORS),
        "null_count": ~all_not_null(COUNT_COLUMNS),
        "null_lag": ~all_not_null(SHELTER_SERIES.lag_names),
        "feature_rows": lit(True),
    }
    first_reason = coalesce(
        *(when(condition, name) for name, condition in reasons.items())
    )
    reason_counts = (
        with_inputs(with_position(current_observations(reports)), indicators)
        .withColumn("fate", first_reason)
        .groupBy(SHELTER_ID)
        .agg(count("*").alias("observations"), *class_counts(col("fate"), *reasons))
    )
    report_counts = reports.groupBy(SHELTER_ID).agg(count("*").alias("report_rows"))
    return (
        report_counts.filter(isnotnull(SHELTER_ID))
        .join(reason_counts, SHELTER_ID, "left")
        .fillna(0)
    )


def missing_indicators(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """List missing indicators per observed city and year, with affected row and shelter counts."""
    join_keys = [CITY_ID, JOIN_YEAR]
    observed = (
        observations.filter(isnotnull(CITY_ID))
        .groupBy(CITY_ID, year(CENSUS_DATE).alias(JOIN_YEAR))
        .agg(
            count("*").alias("n_observations"),
            count_distinct(SHELTER_ID).alias("n_shelters"),
        )
    )
    return (
        observed.join(indicators, join_keys, "left")
        .unpivot(observed.columns, list(INDICATORS), "indicator", "value")
        .filter(isnull("value"))
        .select(*join_keys, "indicator", "n_observations", "n_shelters")
    )


def version_differences(v1_features: DataFrame, v2_features: DataFrame) -> DataFrame:
    """Count each shelter's rows found in only one feature table, and rows whose lags differ."""
    change = col(CHANGE)
    return (
        diff_by_key(
            v1_features, v2_features, SHELTER_DATE_KEY, SHELTER_SERIES.lag_names
        )
        .groupBy(SHELTER_ID)
        .agg(
            count_if(change != INSERTED).alias("v1_rows"),
            count_if(change != DELETED).alias("v2_rows"),
            count_if(change == DELETED).alias("only_v1"),
            count_if(change == INSERTED).alias("only_v2"),
            count_if(change == UPDATED).alias("changed_rows"),
        )
    )


def predicted_days(reports: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Count observed, predicted, unpredicted and late-predicted days per shelter and month."""
    observed = reports.filter(has_shelter_day()).select(
        *SHELTER_DATE_KEY, lit(True).alias("observed")
    )
    predicted = prediction_log.filter(isnotnull(PREDICTED)).select(
        *SHELTER_DATE_KEY, col("written_at").cast("date").alias("written_on")
    )
    return (
        observed.unionByName(predicted, allowMissingColumns=True)
        .groupBy(*SHELTER_DATE_KEY)
        .agg(
            F.max("observed").alias("observed"), F.min("written_on").alias("written_on")
        )
        .groupBy(SHELTER_ID, trunc(CENSUS_DATE, "month").alias("month_start"))
        .agg(
            count("observed").alias("observed_days"),
            count("written_on").alias("predicted_days"),
            count_if(isnull("written_on")).alias("unpredicted_days"),
            count_if(datediff("written_on", CENSUS_DATE) > 1).alias("late_days"),
        )
    )


def active_series(reports: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate the distinct shelters and cities reporting in the window ending on each date.

    Reports are scanned once into one fixed-size sketch per day, and only the sketches are
    replicated across windows. A theta sketch depends only on the set of values, so duplicates
    and row order do not affect the estimates.
    """
    id_col_by_metric = {"active_shelters": SHELTER_ID, "active_cities": CITY_ID}
    daily_sketches = (
        reports.filter(has_shelter_day())
        .groupBy(CENSUS_DATE)
        .agg(
            count("*").alias("report_rows"),
            *(
                theta_sketch_agg(id_col, _SKETCH_BITS).alias(name)
                for name, id_col in id_col_by_metric.items()
            ),
        )
    )
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add(CENSUS_DATE, col("days_later")).alias(CENSUS_DATE))
        .agg(
            F.sum(when(col("days_later") == 0, col("report_rows"))).alias(
                "report_rows"
            ),
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
                for name in id_col_by_metric
            ),
        )
        .filter(isnotnull("report_rows"))
    )
