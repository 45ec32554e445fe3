"""Tables for the forecast dashboard. All functions expect one prediction per shelter and day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, max_by, trunc, when

from tallycast.columns import CHILDREN, CITY_ID, CENSUS_DATE, PREDICTED, SHELTER_ID
from tallycast.functions.dates import (
    format_date,
    format_timestamp,
    timestamp_ntz_literal,
)
from tallycast.operators.features import all_not_null
from tallycast.operators.ordering import with_position

# Display names for the dashboard columns and the two chart curves.
_DISPLAY_NAMES = {CENSUS_DATE: "date", PREDICTED: "predicted", CHILDREN: "actual"}
_CURVES = {PREDICTED: "Predicted", CHILDREN: "Actual"}


def with_display_names(predictions: DataFrame) -> DataFrame:
    """Select the shelter ID and the ``date``, ``predicted`` and ``actual`` display columns."""
    return predictions.select(SHELTER_ID, *_DISPLAY_NAMES).withColumnsRenamed(
        _DISPLAY_NAMES
    )


def history(predictions: DataFrame) -> DataFrame:
    """Return predicted and actual counts with each day's position in its shelter's series."""
    numbered = with_position(predictions.select(SHELTER_ID, *_DISPLAY_NAMES))
    bigint_position = col("position").cast("bigint")
    return numbered.withColumn("position", bigint_position).withColumnsRenamed(
        _DISPLAY_NAMES
    )


def headlines(
    predictions: DataFrame, shelters: DataFrame, refreshed_at: datetime
) -> DataFrame:
    """Return each shelter's latest prediction, or no date and a count of 0 if it has none."""
    latest_predictions = predictions.groupBy(SHELTER_ID).agg(
        F.max(CENSUS_DATE).alias("newest_day"),
        max_by(PREDICTED, CENSUS_DATE).alias(PREDICTED),
    )
    return latest_predictions.join(
        shelters.select(SHELTER_ID), SHELTER_ID, "full"
    ).select(
        SHELTER_ID,
        format_date(col("newest_day")).alias("date"),
        when(isnull("newest_day"), 0)
        .otherwise(col(PREDICTED))
        .alias("predicted_children"),
        format_timestamp(timestamp_ntz_literal(refreshed_at)).alias("last_updated"),
    )


def _unpivot_curves(df: DataFrame, id_cols: list[str]) -> DataFrame:
    renamed = df.withColumnsRenamed(_CURVES)
    return renamed.unpivot(id_cols, list(_CURVES.values()), "type", "children_count")


def comparison_series(predictions: DataFrame) -> DataFrame:
    """Unpivot each shelter day into Predicted and Actual chart rows, keeping null counts."""
    return _unpivot_curves(
        predictions.withColumnRenamed(CENSUS_DATE, "date"), [SHELTER_ID, "date"]
    )


def city_trend(predictions: DataFrame) -> DataFrame:
    """Average daily city totals by day, week and month, using the same shelters for both curves."""
    daily_totals = (
        predictions.filter(all_not_null((CITY_ID, *_CURVES)))
        .groupBy(CITY_ID, CENSUS_DATE)
        .agg(*(F.sum(curve).alias(curve) for curve in _CURVES))
    )
    period_starts = {
        "day": col(CENSUS_DATE),
        "week": trunc(CENSUS_DATE, "week"),
        "month": trunc(CENSUS_DATE, "month"),
    }
    group_keys = [CITY_ID, "grain", "period_start"]
    means = (
        daily_totals.withColumns(period_starts)
        .unpivot([CITY_ID, *_CURVES], list(period_starts), "grain", "period_start")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_days"), *(avg(curve).alias(curve) for curve in _CURVES)
        )
    )
    curves = _unpivot_curves(means, [*group_keys, "n_days"])
    return curves.select(*group_keys, "type", "n_days", "children_count")
