"""Read and validate long-format yearly economic forecasts with loosely formatted values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tallycast.columns import (
    CITY_ID,
    FORECAST_LABEL,
    FORECAST_VALUE,
    FORECAST_YEAR,
    PUBLISHED_ON,
    REQUESTED_LABELS,
)
from tallycast.functions.numbers import is_blank, is_junk, parse_decimal
from tallycast.sources.csv_files import RAGGED, read_csv, with_ragged_column

FORECAST_COLUMNS = {
    CITY_ID: "bigint",
    FORECAST_YEAR: "int",
    FORECAST_LABEL: "string",
    FORECAST_VALUE: "string",
    PUBLISHED_ON: "date",
}
FORECAST_SCHEMA = ", ".join(map(" ".join, FORECAST_COLUMNS.items()))

NO_KEY, EMPTY, JUNK, OK = STATUSES = ("no_key", "empty", "junk", "ok")


def read_forecasts(
    spark: SparkSession, path: str, city_id: int | None = None
) -> DataFrame:
    """Read the required forecast columns, leaving the value as a string.

    Pass ``city_id`` for a single-city file, which may omit the city and publication date columns.
    """
    defaults = (
        None if city_id is None else {CITY_ID: lit(city_id), PUBLISHED_ON: lit(None)}
    )
    return read_csv(spark, path, FORECAST_COLUMNS, defaults, keep_ragged=True)


def usable_forecasts(raw_df: DataFrame) -> DataFrame:
    """Parse values as doubles and drop rows without a city, year, label or numeric value."""
    parsed_df = raw_df.select(*FORECAST_COLUMNS).withColumn(
        FORECAST_VALUE, parse_decimal(FORECAST_VALUE)
    )
    return parsed_df.dropna(
        subset=[CITY_ID, FORECAST_YEAR, FORECAST_LABEL, FORECAST_VALUE]
    )


def requested_forecasts(
    raw_df: DataFrame, labels: Sequence[str] = REQUESTED_LABELS
) -> DataFrame:
    """Return the rows whose label exactly matches one of ``labels``."""
    return raw_df.filter(col(FORECAST_LABEL).isin(*labels)).select(*FORECAST_COLUMNS)


def validate_forecasts(
    raw_df: DataFrame, labels: Sequence[str] = REQUESTED_LABELS
) -> DataFrame:
    """Return the requested rows with a validation ``status``. Other labels are ignored."""
    status = (
        when(isnull(CITY_ID) | isnull(FORECAST_YEAR), NO_KEY)
        .when(is_blank(FORECAST_VALUE), EMPTY)
        .when(is_junk(FORECAST_VALUE), JUNK)
        .otherwise(OK)
    )
    return requested_forecasts(raw_df, labels).withColumn("status", status)


def rejected_forecasts(
    raw_df: DataFrame, labels: Sequence[str] = REQUESTED_LABELS
) -> DataFrame:
    """Return the invalid rows for ``labels``, plus all ragged rows, since their label is unknown.

    An empty value is not an error: it means there is no forecast.
    """
    invalid_df = validate_forecasts(raw_df, labels).filter(
        col("status").isin(NO_KEY, JUNK)
    )
    ragged_df = with_ragged_column(raw_df).filter(isnotnull(RAGGED))
    flagged_ragged_df = ragged_df.select(
        *FORECAST_COLUMNS, lit(RAGGED).alias("status"), RAGGED
    )
    return invalid_df.unionByName(flagged_ragged_df, allowMissingColumns=True)
