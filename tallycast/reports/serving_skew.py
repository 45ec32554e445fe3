"""Training-serving skew: lag features available at prediction time versus at training time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallycast.columns import CHILDREN, CENSUS_DATE, SHELTER_ID, SHELTER_DATE_KEY
from tallycast.operators.lookup import salted_left_join
from tallycast.runtime import materialize
from tallycast.sources.logs import has_shelter_day

LAGS = (1, 7)

# This lookback almost always covers the lag dates; otherwise the full history is searched.
_RECENT_DAYS = 16


def serving_skew(prediction_log: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare each current prediction's lags as of its write time with their latest values.

    ``late_days`` counts how many of the last seven days had no report at write time. The ``cause``
    of a mismatch is ``late_report`` if there are any, and ``correction`` otherwise.
    """
    reports = reports.filter(has_shelter_day())
    resolved_lags = materialize(
        _resolve_lag_days(_aggregate_by_shelter_day(prediction_log, reports))
    )
    joined = resolved_lags.join(
        _superseded_counts(resolved_lags, reports), list(SHELTER_DATE_KEY), "left"
    )
    known_counts = [
        when(_was_revised(lag), col(f"then_{lag}")).otherwise(col(f"known_{lag}.count"))
        for lag in LAGS
    ]
    lags = joined.select(
        *SHELTER_DATE_KEY,
        *(
            count.cast("double").alias(f"known_lag_{lag}")
            for lag, count in zip(LAGS, known_counts)
        ),
        *(col(f"final_{lag}").cast("double").alias(f"final_lag_{lag}") for lag in LAGS),
        "late_days",
    )
    lags_match = expr(
        " AND ".join(f"known_lag_{lag} <=> final_lag_{lag}" for lag in LAGS)
    )
    cause = (
        when(lags_match, "none")
        .when(col("late_days") > 0, "late_report")
        .otherwise("correction")
    )
    return lags.withColumn("cause", cause)


def _aggregate_by_shelter_day(
    prediction_log: DataFrame, reports: DataFrame
) -> DataFrame:
    """Aggregate reports and predictions to one row per shelter and date."""
    reported = reports.groupBy(*SHELTER_DATE_KEY).agg(
        F.min("received_at").alias("first_at"),
        max_by("received_at", "report_id").alias("final_at"),
        max_by(CHILDREN, "report_id").alias("count"),
    )
    written_at = max_by("written_at", "prediction_id").alias("written_at")
    predicted = prediction_log.groupBy(*SHELTER_DATE_KEY).agg(written_at)
    return reported.join(predicted, list(SHELTER_DATE_KEY), "full")


def _resolve_lag_days(shelter_days: DataFrame) -> DataFrame:
    """Resolve each prediction's lag dates from a per-shelter array with one entry per date."""
    entries = collect_list(
        struct(CENSUS_DATE, "first_at", "final_at", "count", "written_at")
    )
    shelter_histories = shelter_days.groupBy(SHELTER_ID).agg(
        sort_array(entries, asc=False).alias("days")
    )

    def build_lag_histories(day: Column, index: Column) -> Column:
        def get_prior_days(predicate: Callable[[Column], Column]) -> Column:
            recent_matches, all_matches = (
                F.filter(F.slice("days", index + 2, lookback), predicate)
                for lookback in (_RECENT_DAYS, size("days"))
            )
            matches = when(size(recent_matches) >= max(LAGS), recent_matches).otherwise(
                all_matches
            )
            return F.slice(matches, 1, max(LAGS))

        known_days = get_prior_days(
            lambda prior_day: prior_day["first_at"] < day["written_at"]
        )
        final_days = get_prior_days(lambda prior_day: prior_day["first_at"].isNotNull())
        prediction_fields = (
            day[name].alias(name) for name in (CENSUS_DATE, "written_at")
        )
        lag_histories = struct(
            *prediction_fields, known_days.alias("known"), final_days.alias("final")
        )
        return when(day["written_at"].isNotNull(), lag_histories)

    late_arrivals = F.filter(
        "final", lambda prior_day: prior_day["first_at"] >= col("written_at")
    )
    return (
        shelter_histories.select(
            SHELTER_ID, inline(transform("days", build_lag_histories))
        )
        .filter(isnotnull("written_at"))
        .select(
            *SHELTER_DATE_KEY,
            "written_at",
            *(get("known", lag - 1).alias(f"known_{lag}") for lag in LAGS),
            *(get("final", lag - 1)["count"].alias(f"final_{lag}") for lag in LAGS),
            size(late_arrivals).alias("late_days"),
        )
    )


def _was_revised(lag: int) -> Column:
    return col(f"known_{lag}.final_at") >= col("written_at")


def _superseded_counts(resolved_lags: DataFrame, reports: DataFrame) -> DataFrame:
    """Look up point-in-time report counts only for lags revised after the prediction's write."""
    revised_lags = [
        when(
            _was_revised(lag),
            struct(lit(lag).alias("lag"), f"known_{lag}.{CENSUS_DATE}"),
        )
        for lag in LAGS
    ]
    lookup_keys = resolved_lags.select(
        SHELTER_ID,
        col(CENSUS_DATE).alias("predicted_day"),
        "written_at",
        explode(array_compact(array(*revised_lags))).alias("revised"),
    ).select(SHELTER_ID, "predicted_day", "written_at", "revised.*")
    as_of_counts = (
        max_by(CHILDREN, when(col("lag") == lag, col("report_id"))).alias(f"then_{lag}")
        for lag in LAGS
    )
    return (
        salted_left_join(
            reports, lookup_keys, SHELTER_DATE_KEY, spread_by=["report_id"]
        )
        .filter(col("received_at") < col("written_at"))
        .groupBy(SHELTER_ID, col("predicted_day").alias(CENSUS_DATE))
        .agg(*as_of_counts)
    )
