"""Pivot long-format economic forecasts into yearly, quarterly and daily indicator columns.

Forecast values must already be numeric; ``sources.forecasts`` parses the raw values.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    dayofyear,
    explode,
    floor,
    lead,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from tallycast.columns import (
    CITY_ID,
    CENSUS_DATE,
    FORECAST_LABEL,
    FORECAST_VALUE,
    FORECAST_YEAR,
    LABEL_TO_INDICATOR,
    INDICATORS,
    JOIN_QUARTER,
    JOIN_YEAR,
    MODEL_LABELS,
    PUBLISHED_ON,
)
from tallycast.functions.labels import column_names, quoted
from tallycast.functions.numbers import finite_or_null
from tallycast.operators.features import join_indicators
from tallycast.operators.schema import select_by_name
from tallycast.series import SHELTER_SERIES

_TOTALS = {"sum": "double", "count": "bigint"}
_LAST_DAY_OF_YEAR = 366
_DAYS_PER_BLOCK = 16


def _value_for_label(label: str) -> Column:
    return when(col(FORECAST_LABEL) == label, finite_or_null(col(FORECAST_VALUE)))


def _label_means(labels: Sequence[str]) -> list[Column]:
    """Build a conditional mean for each label.

    This pivots in a single aggregation and, unlike ``pivot``, supports streaming DataFrames.
    """
    return [
        avg(_value_for_label(label)).alias(name)
        for label, name in column_names(labels).items()
    ]


def yearly_means(
    forecasts: DataFrame, labels: Sequence[str] = MODEL_LABELS
) -> DataFrame:
    """Return each label's mean forecast and the total forecast count per city and year."""
    return (
        forecasts.filter(col(FORECAST_LABEL).isin(*labels))
        .groupBy(CITY_ID, col(FORECAST_YEAR).alias(JOIN_YEAR))
        .agg(*_label_means(labels), count("*").alias("n_forecasts"))
    )


def total_columns(indicators: Iterable[str]) -> dict[str, str]:
    """Return the names and types of the ``yearly_totals`` columns for these indicators."""
    return {
        f"{name}_{agg}": dtype for name in indicators for agg, dtype in _TOTALS.items()
    }


def yearly_totals(forecasts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return each label's sum and count per city and year. Unlike means, these are additive."""
    agg_exprs = [
        call_function(agg, _value_for_label(label)).alias(f"{name}_{agg}")
        for label, name in column_names(labels).items()
        for agg in _TOTALS
    ]
    filtered = forecasts.filter(col(FORECAST_LABEL).isin(*labels))
    return filtered.groupBy(CITY_ID, col(FORECAST_YEAR).alias(JOIN_YEAR)).agg(
        *agg_exprs
    )


def means_from_totals(totals: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Convert ``yearly_totals`` output to the equivalent ``yearly_means`` output."""
    sums, counts = (
        [col(quoted(f"{name}_{agg}")) for name in indicators] for agg in _TOTALS
    )
    means = dict(zip(indicators, map(try_divide, sums, counts), strict=True))
    wide_df = totals.withColumns(means | {"n_forecasts": sum(counts)}).filter(
        "n_forecasts > 0"
    )
    return select_by_name(wide_df, [CITY_ID, JOIN_YEAR, *indicators, "n_forecasts"])


def drop_empty_columns(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Drop all-null columns, except those in ``keep``. Triggers one Spark job."""
    candidates = [name for name in df.columns if name not in keep]
    non_null_counts = df.agg(*(count(name).alias(name) for name in candidates)).first()
    return df.drop(*(name for name in candidates if non_null_counts[name] == 0))


def quarterly_means(
    forecasts: DataFrame, labels: Sequence[str] = MODEL_LABELS
) -> DataFrame:
    """Return each label's mean forecast per city, year and quarter."""
    period = col(FORECAST_YEAR).alias(JOIN_YEAR), col("reference_quarter").alias(
        JOIN_QUARTER
    )
    return (
        forecasts.filter(col(FORECAST_LABEL).isin(*labels))
        .groupBy(CITY_ID, *period)
        .agg(*_label_means(labels))
        .dropna(subset=[CITY_ID, JOIN_YEAR, JOIN_QUARTER])
    )


def join_quarterly(days: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each daily shelter row to its city's mean forecasts for that calendar quarter."""
    with_quarter = days.withColumn("quarter_start", trunc(CENSUS_DATE, "quarter"))
    return join_indicators(
        with_quarter, quarterly_means(forecasts), SHELTER_SERIES, quarterly=True
    )


def _means_between_releases(forecasts: DataFrame) -> DataFrame:
    """Compute cumulative means per city and year, each with its day-of-year validity interval."""
    valid_from = date_add(PUBLISHED_ON, 1)
    first_day = when(year(valid_from) < col(FORECAST_YEAR), 1).otherwise(
        dayofyear(valid_from)
    )
    values = {
        name: _value_for_label(label) for label, name in LABEL_TO_INDICATOR.items()
    }
    releases = (
        forecasts.filter(col(FORECAST_LABEL).isin(*MODEL_LABELS))
        .filter(year(valid_from) <= col(FORECAST_YEAR))
        .groupBy(CITY_ID, FORECAST_YEAR, first_day.alias("first_day"))
        .agg(
            count("*").alias("n"),
            *(F.sum(value).alias(f"{name}_sum") for name, value in values.items()),
            *(count(value).alias(f"{name}_n") for name, value in values.items()),
        )
    )
    window = Window.partitionBy(CITY_ID, FORECAST_YEAR).orderBy("first_day")
    return releases.select(
        CITY_ID,
        FORECAST_YEAR,
        "first_day",
        (lead("first_day", 1, _LAST_DAY_OF_YEAR + 1).over(window) - 1).alias(
            "last_day"
        ),
        F.sum("n").over(window).alias("n_forecasts"),
        *(
            try_divide(
                F.sum(f"{name}_sum").over(window), F.sum(f"{name}_n").over(window)
            ).alias(name)
            for name in INDICATORS
        ),
    )


def join_forecasts_as_of(days: DataFrame, forecasts: DataFrame) -> DataFrame:
    """As-of join each daily shelter row to the means of forecasts published before its date.

    Forecasts are first aggregated to cumulative means, at most one per day of the year. The range
    join is then keyed on buckets of days, which spreads a large city across many tasks and
    compares each row with only the few intervals in its bucket.
    """

    def to_bucket(day_of_year: Column) -> Column:
        return floor(day_of_year / _DAYS_PER_BLOCK)

    buckets = sequence(to_bucket(col("first_day")), to_bucket(col("last_day")))
    intervals = _means_between_releases(forecasts).withColumn("block", explode(buckets))
    intervals = intervals.withColumnRenamed(CITY_ID, "forecast_city")
    day_of_year = dayofyear(CENSUS_DATE)
    join_conditions = [
        col(CITY_ID) == col("forecast_city"),
        year(CENSUS_DATE) == col(FORECAST_YEAR),
        to_bucket(day_of_year) == col("block"),
        day_of_year.between(col("first_day"), col("last_day")),
    ]
    return days.join(intervals, join_conditions, "left").select(
        *days.columns, *INDICATORS, coalesce("n_forecasts", lit(0)).alias("n_forecasts")
    )
