"""Definitions of the tables maintained by the batch jobs."""

from collections.abc import Iterable

from tallycast.columns import (
    CHILDREN,
    CITY_ID,
    COUNT_COLUMNS,
    CENSUS_DATE,
    JOIN_QUARTER,
    JOIN_YEAR,
    PREDICTED,
    PREDICTION_LINEAGE_COLUMNS,
    SCORE,
    SHELTER_ID,
)
from tallycast.functions.dates import CALENDAR_FIELDS
from tallycast.functions.labels import column_names, quoted
from tallycast.operators.indicators import total_columns
from tallycast.operators.versions import MARKED_COLUMN, STANDARD_VERSION, FeatureVersion
from tallycast.series import SHELTER_SERIES, SeriesSpec
from tallycast.sources.keyed_table import TableSpec

INDICATOR_CACHE = "indicator_cache"
QUARTERLY_INDICATORS = "quarterly_indicators"

# ID of the streaming micro-batch that wrote the row.
BATCH = "batch_id"


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build the DDL for columns that share a data type."""
    return ", ".join(f"{quoted(name)} {data_type}" for name in names)


OBSERVATION_DDL = f"{SHELTER_ID} bigint, {CENSUS_DATE} date, {CITY_ID} bigint, {columns_ddl(COUNT_COLUMNS, 'bigint')}"

OBSERVATIONS = TableSpec(
    name="observations",
    description="The current head counts per shelter and day, and the feed record behind them.",
    columns=f"{OBSERVATION_DDL}, fetch_id bigint, record_no int",
    key=(SHELTER_ID, CENSUS_DATE),
    event_time=CENSUS_DATE,
    series=SHELTER_ID,
)

FEED_RECORDS = TableSpec(
    name="feed_records",
    description="Every good record that the daily service has delivered, by the day it counts.",
    columns=OBSERVATIONS.columns,
    key=(SHELTER_ID, CENSUS_DATE, "fetch_id", "record_no"),
    event_time=CENSUS_DATE,
)


def indicator_cache(labels: Iterable[str]) -> TableSpec:
    """Return the table spec for the yearly indicator cache with the given labels."""
    total_types = total_columns(column_names(labels).values())
    totals_ddl = ", ".join(
        f"{quoted(name)} {dtype}" for name, dtype in total_types.items()
    )
    return TableSpec(
        name=INDICATOR_CACHE,
        description="The sums and counts behind each city's yearly means, and their last batch.",
        columns=f"{CITY_ID} bigint, {JOIN_YEAR} int, {totals_ddl}, {BATCH} bigint",
        key=(CITY_ID, JOIN_YEAR),
    )


def quarterly_table(spec: SeriesSpec) -> TableSpec:
    """Return the quarterly table spec for the indicators in ``spec``."""
    period_cols = (JOIN_YEAR, JOIN_QUARTER)
    return TableSpec(
        name=QUARTERLY_INDICATORS,
        description="The mean forecasts of each city and calendar quarter.",
        columns=f"{CITY_ID} bigint, {columns_ddl(period_cols, 'int')}, {columns_ddl(spec.indicators, 'double')}",
        key=(CITY_ID, *period_cols),
    )


def feature_table(
    spec: SeriesSpec, version: FeatureVersion = STANDARD_VERSION
) -> TableSpec:
    """Return a versioned shelter feature table spec with the indicators and lags in ``spec``."""
    calendar_ddl = ", ".join(
        f"{name} int"
        + (f" COMMENT '{version.comment}'" if name == MARKED_COLUMN else "")
        for name in CALENDAR_FIELDS
    )
    return TableSpec(
        name="features",
        description=f"Complete shelter days with their model inputs, by {version}.",
        columns=(
            f"{OBSERVATION_DDL}, {columns_ddl(spec.indicators, 'double')}, {calendar_ddl}, "
            f"{columns_ddl(spec.lag_names, 'double')}"
        ),
        key=(SHELTER_ID, CENSUS_DATE),
        event_time=CENSUS_DATE,
        version=version.number,
    )


FEATURES = feature_table(SHELTER_SERIES)

PREDICTIONS = TableSpec(
    name="predictions",
    description="Predicted and actual child counts. Imported rows name a run, not a score.",
    columns=(
        f"{SHELTER_ID} bigint, {CENSUS_DATE} date, {CITY_ID} bigint, {PREDICTED} bigint, {CHILDREN} bigint, "
        f"{SCORE} double, {columns_ddl(PREDICTION_LINEAGE_COLUMNS, 'bigint')}"
    ),
    key=(SHELTER_ID, CENSUS_DATE),
    event_time=CENSUS_DATE,
)
