"""Feature engineering for daily series: lags, calendar fields and economic indicators.

Backfills, daily updates, streams and forecasts all share these functions, so an incrementally
maintained table matches a full rebuild.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    equal_null,
    expr,
    lit,
    map_from_entries,
    quarter,
    struct,
    trunc,
    try_element_at,
    xxhash64,
)

from tallycast.columns import (
    CITY_ID,
    COUNT_COLUMNS,
    CENSUS_DATE,
    JOIN_QUARTER,
    JOIN_YEAR,
)
from tallycast.functions.dates import calendar_fields
from tallycast.functions.labels import quoted
from tallycast.operators.lookup import salted_left_join
from tallycast.operators.schema import select_by_name
from tallycast.operators.versions import STANDARD_VERSION, FeatureVersion
from tallycast.series import SHELTER_SERIES, SeriesSpec


def row_lags(spec: SeriesSpec) -> dict[str, Column]:
    """Build lags offset by row count, which look further back when dates are missing."""
    window = spec.in_day_order()
    return {
        lag.name: F.lag(lag.source, lag.steps).over(window).cast("double")
        for lag in spec.lags
    }


def calendar_lags(spec: SeriesSpec) -> dict[str, Column]:
    """Build lags offset by calendar days, which are null when that exact date is missing."""
    return {
        lag.name: F.max(lag.source)
        .over(spec.days_between(-lag.steps, -lag.steps))
        .cast("double")
        for lag in spec.lags
    }


def _period(spec: SeriesSpec, quarterly: bool) -> dict[str, Column]:
    year = {JOIN_YEAR: F.year(spec.day)}
    return year | {JOIN_QUARTER: quarter(spec.day)} if quarterly else year


def join_indicators(
    days: DataFrame, indicators: DataFrame, spec: SeriesSpec, quarterly: bool = False
) -> DataFrame:
    """Left-join indicators to daily rows on region, calendar year and optionally quarter."""
    period = _period(spec, quarterly)
    join_keys = [*spec.region, *period]
    dimension = indicators.select(*join_keys, *spec.indicators)
    return salted_left_join(
        days.withColumns(period), dimension, join_keys, spread_by=spec.row_key
    ).drop(*period)


def _join_by_series(
    days: DataFrame, indicators: DataFrame, spec: SeriesSpec, quarterly: bool
) -> DataFrame:
    """Like ``join_indicators``, but join on the series key to avoid reshuffling the daily rows.

    Indicators are looked up once per series, region and period, then collected into one map per
    series. The final join uses the partitioning that the lag windows already require.
    """
    if not spec.keys or not spec.indicators:
        return join_indicators(days, indicators, spec, quarterly)
    period_start = trunc(spec.day, "quarter" if quarterly else "year").alias(spec.day)
    period_key = struct(*spec.region, period_start)
    periods = days.select(
        *dict.fromkeys((*spec.keys, *spec.region)), period_start
    ).distinct()
    key_aliases = [f"_series_{i}" for i in range(len(spec.keys))]
    entries = collect_list(struct(period_key, struct(*spec.indicators)))
    # Without the hash in the grouping key, this side would force its partition count on ``days``.
    indicator_maps = (
        join_indicators(periods, indicators, spec, quarterly)
        .groupBy(*spec.keys, xxhash64(*spec.keys).alias("_hash"))
        .agg(map_from_entries(entries))
        .drop("_hash")
        .toDF(*key_aliases, "_by_period")
    )
    # Null-safe equality requires a different partitioning, so use it only for nullable keys.
    join_conditions = [
        equal_null(key, alias) if days.schema[key].nullable else col(key) == col(alias)
        for key, alias in zip(spec.keys, key_aliases, strict=True)
    ]
    joined = days.join(indicator_maps, join_conditions, "left")
    enriched = joined.withColumn("_found", try_element_at("_by_period", period_key))
    return enriched.select(*map(quoted, days.columns), "_found.*")


def _derived_columns(spec: SeriesSpec, version: FeatureVersion) -> dict[str, Column]:
    build_lags = calendar_lags if version.calendar_lags else row_lags
    return build_lags(spec) | calendar_fields(spec.day)


def with_inputs(
    observations: DataFrame,
    indicators: DataFrame,
    spec: SeriesSpec = SHELTER_SERIES,
    version: FeatureVersion = STANDARD_VERSION,
) -> DataFrame:
    """Add the feature columns to every observation, with nulls for missing values.

    The join and the lags both work by series and leave the rows partitioned and sorted that way,
    so a downstream per-series split or aggregation needs no further shuffle.
    """
    joined = _join_by_series(observations, indicators, spec, version.quarterly)
    derived = joined.withColumns(_derived_columns(spec, version))
    return version.mark(select_by_name(derived, [*observations.columns, *spec.inputs]))


def build_inputs_where(
    condition: Column,
    observations: DataFrame,
    indicators: DataFrame,
    spec: SeriesSpec,
    version: FeatureVersion = STANDARD_VERSION,
) -> DataFrame:
    """Like ``with_inputs``, but return only the rows matching ``condition``.

    The other rows contribute to lags and are filtered out before the join.
    """
    derived = observations.withColumns(
        _derived_columns(spec, version) | {"_wanted": condition}
    )
    joined = join_indicators(
        derived.filter("_wanted"), indicators, spec, version.quarterly
    )
    return version.mark(select_by_name(joined, [*observations.columns, *spec.inputs]))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when none of the columns is null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def all_not_null_or_nan(names: Sequence[str]) -> Column:
    """Return a predicate that is true when none of the numeric columns is null or NaN."""
    return all_not_null(names) & ~expr(
        " OR ".join(f"isnan({quoted(name)})" for name in names)
    )


def is_complete(spec: SeriesSpec = SHELTER_SERIES) -> Column:
    """Return a predicate for ``with_inputs`` rows that have every value the feature table needs."""
    return all_not_null((*spec.region, spec.day)) & all_not_null_or_nan(
        (*spec.measures, *spec.inputs)
    )


def build_features(
    observations: DataFrame,
    indicators: DataFrame,
    spec: SeriesSpec = SHELTER_SERIES,
    version: FeatureVersion = STANDARD_VERSION,
) -> DataFrame:
    """Build the feature table. Incomplete rows are dropped last, so lags can still use them."""
    return with_inputs(observations, indicators, spec, version).filter(
        is_complete(spec)
    )


def build_incremental_inputs(
    history: DataFrame,
    new_days: DataFrame,
    indicators: DataFrame,
    spec: SeriesSpec = SHELTER_SERIES,
    version: FeatureVersion = STANDARD_VERSION,
) -> DataFrame:
    """Compute features for ``new_days`` only, with lags over both ``history`` and the new rows."""
    days = history.withColumn("_is_new", lit(False)).unionByName(
        new_days.withColumn("_is_new", lit(True))
    )
    return build_inputs_where(col("_is_new"), days, indicators, spec, version).drop(
        "_is_new"
    )


def city_totals(observations: DataFrame) -> DataFrame:
    """Sum shelter counts by city and date, excluding rows with a null city or count."""
    return (
        observations.filter(all_not_null((CITY_ID, *COUNT_COLUMNS)))
        .groupBy(CITY_ID, CENSUS_DATE)
        .agg(
            count("*").alias("n_shelters"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
    )
