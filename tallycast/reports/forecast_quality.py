"""Economic forecast quality checks: invalid values, label collisions and forecast spread."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    min_by,
    when,
)

from tallycast.columns import (
    CITY_ID,
    FORECAST_LABEL,
    FORECAST_VALUE,
    FORECAST_YEAR,
    PUBLISHED_ON,
    REQUESTED_LABELS,
)
from tallycast.functions.labels import sanitize_label
from tallycast.functions.metrics import class_counts
from tallycast.runtime import small_frame
from tallycast.sources.forecasts import (
    JUNK,
    STATUSES,
    validate_forecasts,
    usable_forecasts,
)


def value_statuses(
    raw_forecasts: DataFrame, labels: Sequence[str] = REQUESTED_LABELS
) -> DataFrame:
    """Count rows and cities for every label and status, reporting 0 for unpublished labels."""
    keys = [FORECAST_LABEL, "status"]
    status_counts = (
        validate_forecasts(raw_forecasts, labels)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(CITY_ID).alias("n_cities"),
            F.min(when(col("status") == JUNK, col(FORECAST_VALUE))).alias("example"),
        )
    )
    schema = f"{FORECAST_LABEL} string, status string"
    expected_keys = small_frame(
        raw_forecasts.sparkSession, product(labels, STATUSES), schema
    )
    return expected_keys.join(status_counts, keys, "left").fillna(
        0, ["n_rows", "n_cities"]
    )


def label_names(yearly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Map each label in use to its sanitized column name and flag name collisions."""
    sources = {"yearly_rows": yearly, "quarterly_rows": quarterly}
    yearly_labels, quarterly_labels = (
        df.select(FORECAST_LABEL, lit(name).alias("source"))
        for name, df in sources.items()
    )
    return (
        yearly_labels.unionByName(quarterly_labels)
        .filter(isnotnull(FORECAST_LABEL))
        .groupBy(FORECAST_LABEL)
        .agg(*class_counts(col("source"), *sources))
        .select(
            FORECAST_LABEL,
            sanitize_label(FORECAST_LABEL).alias("column_name"),
            *sources,
        )
        .withColumn("collides", count("*").over(Window.partitionBy("column_name")) > 1)
    )


def forecast_spread(raw_forecasts: DataFrame) -> DataFrame:
    """Compute the mean, range, and first and latest release means per city, year and label."""
    keys = (CITY_ID, FORECAST_YEAR, FORECAST_LABEL)
    release_stats = (
        usable_forecasts(raw_forecasts)
        .groupBy(*keys, PUBLISHED_ON)
        .agg(
            count("*").alias("n"),
            F.sum(FORECAST_VALUE).alias("total"),
            F.min(FORECAST_VALUE).alias("low"),
            F.max(FORECAST_VALUE).alias("high"),
        )
    )
    release_mean = col("total") / col("n")
    return release_stats.groupBy(*keys).agg(
        F.sum("n").alias("n_values"),
        (F.sum("total") / F.sum("n")).alias("mean_value"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        min_by(release_mean, PUBLISHED_ON).alias("first_release"),
        max_by(release_mean, PUBLISHED_ON).alias("latest_release"),
    )
