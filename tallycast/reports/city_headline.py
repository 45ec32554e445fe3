"""Citywide child count estimates for a date that most shelters have not yet reported."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from tallycast.columns import CHILDREN, CITY_ID, CENSUS_DATE, SCORE, SHELTER_ID
from tallycast.functions.numbers import round_to_count

# Sources of a shelter's count, in priority order.
REPORTED, FORECAST, CARRIED = SOURCES = ("reported", "forecast", "carried")


def city_headlines(
    shelters: DataFrame, observations: DataFrame, forecasts: DataFrame, as_of_date: date
) -> DataFrame:
    """Sum child counts over each city's open shelters on ``as_of_date``.

    Each shelter uses its reported count, falling back to its forecast and then its last known
    count. A shelter with none of these is included in ``n_shelters`` but not in the totals.
    """
    opened_on, closed_on = (
        coalesce(name, lit(as_of_date)) for name in ("opened_on", "closed_on")
    )
    open_shelters = shelters.filter(
        isnotnull(CITY_ID) & (opened_on <= as_of_date) & (closed_on >= as_of_date)
    )
    latest_counts = (
        observations.filter(isnotnull(CHILDREN) & (col(CENSUS_DATE) <= as_of_date))
        .groupBy(SHELTER_ID)
        .agg(
            F.max(CENSUS_DATE).alias("last_day"),
            max_by(CHILDREN, CENSUS_DATE).alias("last_count"),
        )
    )
    scores = forecasts.filter(col(CENSUS_DATE) == as_of_date).select(SHELTER_ID, SCORE)
    source = (
        when(col("last_day") == as_of_date, REPORTED)
        .when(isnotnull(SCORE), FORECAST)
        .when(isnotnull("last_count"), CARRIED)
    )
    known_total = zeroifnull(F.sum(when(source != FORECAST, col("last_count"))))
    forecast_total = zeroifnull(F.sum(when(source == FORECAST, col(SCORE))))
    return (
        open_shelters.join(latest_counts, SHELTER_ID, "left")
        .join(scores, SHELTER_ID, "left")
        .groupBy(CITY_ID)
        .agg(
            count("*").alias("n_shelters"),
            *(count_if(source == name).alias(f"n_{name}") for name in SOURCES),
            known_total.alias("known_children"),
            forecast_total.alias("forecast_children"),
            round_to_count(known_total + forecast_total).alias("predicted_children"),
        )
    )
