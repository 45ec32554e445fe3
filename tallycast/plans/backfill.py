"""Bulk loads raw CSV downloads or archived logs into the store's tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallycast.columns import (
    FEED_POSITION_COLUMNS,
    FORECAST_LABEL,
    SCORE,
    SHELTER_DATE_KEY,
)
from tallycast.errors import DataQualityError, SchemaError
from tallycast.functions.labels import column_names
from tallycast.operators.features import build_features
from tallycast.operators.indicators import quarterly_means, yearly_totals
from tallycast.operators.versions import STANDARD_VERSION, FeatureVersion
from tallycast.runtime import materialize, run_concurrently
from tallycast.series import IndicatorChoice
from tallycast.sources import export, forecasts
from tallycast.sources.catalog import (
    BATCH,
    OBSERVATIONS,
    PREDICTIONS,
    feature_table,
    quarterly_table,
)
from tallycast.sources.export import Site
from tallycast.sources.keyed_table import KeyedTable
from tallycast.sources.logs import latest_predictions, drop_null_shelters
from tallycast.sources.store import Store

log = logging.getLogger(__name__)

EXPORT_SOURCE = "census_export"
FORECAST_SOURCE = "economic_forecasts"
_PREVIEW_ROWS = 5


def _raise_on_invalid_rows(invalid_rows: DataFrame, description: str) -> None:
    if example := invalid_rows.first():
        raise DataQualityError(
            f"Found {description}, for example {example.asDict(recursive=True)}"
        )


def check_export(store: Store, parsed: DataFrame, strict: bool = False) -> None:
    """Quarantines invalid export lines. With ``strict``, also raises if there are any."""
    rejected = export.rejected_lines(parsed)
    store.quarantine(EXPORT_SOURCE, rejected)
    if strict:
        _raise_on_invalid_rows(rejected, "faulty lines in the census download")


def check_forecasts(
    store: Store,
    raw_forecasts: DataFrame,
    labels: Sequence[str] | None = None,
    strict: bool = False,
) -> None:
    """Quarantines invalid forecasts. With ``strict``, raises on unparseable or malformed lines.

    Only ``labels`` are validated, defaulting to the store's requested indicators.
    """
    rejected = forecasts.rejected_forecasts(
        raw_forecasts, labels or store.indicator_choice().requested
    )
    store.quarantine(FORECAST_SOURCE, rejected)
    if strict:
        malformed = rejected.filter(col("status") != forecasts.NO_KEY)
        _raise_on_invalid_rows(malformed, "junk or ragged lines among the forecasts")


def choose_indicators(
    store: Store, raw_forecasts: DataFrame, labels: Sequence[str]
) -> None:
    """Sets a new store's indicators to the ``labels`` that have values in ``raw_forecasts``.

    Labels without values are excluded, since an all-null column would make every row incomplete.
    """
    requested = tuple(column_names(labels))
    usable = forecasts.usable_forecasts(
        forecasts.requested_forecasts(raw_forecasts, requested)
    )
    available = {
        label for (label,) in usable.select(FORECAST_LABEL).distinct().collect()
    }
    if not available:
        raise DataQualityError(f"The forecasts have no value for any of {requested}")
    if missing := [label for label in requested if label not in available]:
        log.warning("Leaving out indicators that have no values: %s", missing)
    store.choose_indicators(IndicatorChoice(requested, used=tuple(sorted(available))))


def cache_indicators(store: Store, raw_forecasts: DataFrame) -> DataFrame:
    """Overwrites the cache of yearly forecast means and returns the model's indicators."""
    totals = yearly_totals(
        forecasts.usable_forecasts(raw_forecasts), store.indicator_choice().requested
    )
    store.indicator_cache().replace(totals.withColumn(BATCH, lit(None)))
    store.publish_indicator_cache()
    return store.published_indicators()


def prepare_observations(
    store: Store, lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Parses the census download once and checks it; returns one typed row per shelter and day."""
    parsed = materialize(export.parse_lines(lines))
    check_export(store, parsed, strict)
    return export.export_observations(parsed)


def prepare_indicators(
    store: Store, raw_forecasts: DataFrame, strict: bool = False
) -> DataFrame:
    """Validates the forecast download, then caches and returns its yearly means."""
    return cache_indicators(
        store, _checked_forecasts(store, raw_forecasts, None, strict)
    )


def _checked_forecasts(
    store: Store, raw_forecasts: DataFrame, labels: Sequence[str] | None, strict: bool
) -> DataFrame:
    parsed = materialize(raw_forecasts)
    check_forecasts(store, parsed, labels, strict)
    return parsed


def run_backfill(
    store: Store,
    census_csv: str,
    forecast_csv: str,
    *,
    strict: bool = False,
    labels: Sequence[str] | None = None,
    site: Site | None = None,
) -> DataFrame:
    """Upserts both downloads into the observation and feature tables, creating them if needed.

    Lags are computed from the download only, and existing rows with other keys are unchanged. Both
    files are validated before any write except to quarantine. Returns the loaded feature rows.

    Args:
        strict: Fail on invalid input instead of only quarantining it.
        labels: Indicator labels for a new store, overriding the defaults.
        site: The IDs of the single series, if the downloads have no ID columns.
    """
    spark = store.spark
    lines = export.read_export(spark, census_csv, site)
    raw_forecasts = forecasts.read_forecasts(
        spark, forecast_csv, site.city_id if site else None
    )
    observations, checked_forecasts = run_concurrently(
        spark,
        lambda: drop_null_shelters(
            materialize(prepare_observations(store, lines, strict))
        ),
        lambda: _checked_forecasts(store, raw_forecasts, labels, strict),
    )
    if labels:
        choose_indicators(store, checked_forecasts, labels)
    spec = store.series()
    features = store.ensure_table(feature_table(spec))
    loaded, _ = run_concurrently(
        spark,
        lambda: features.load(
            build_features(
                observations, cache_indicators(store, checked_forecasts), spec
            )
        ),
        lambda: load_observations(store, observations),
    )
    log.info(
        "Loaded %d feature rows with the schema\n%sThe first rows are\n%s",
        loaded.count(),
        loaded.schema.treeString(),
        "\n".join(map(str, loaded.orderBy(*SHELTER_DATE_KEY).take(_PREVIEW_ROWS))),
    )
    return loaded


def _with_null_feed_position(observations: DataFrame) -> DataFrame:
    return observations.withColumns(dict.fromkeys(FEED_POSITION_COLUMNS, lit(None)))


def load_observations(store: Store, observations: DataFrame) -> KeyedTable:
    """Upserts ``observations``, one row per shelter and day, into the observation table."""
    table = store.ensure_table(OBSERVATIONS)
    table.load(_with_null_feed_position(observations))
    return table


def store_observations(store: Store, observations: DataFrame) -> KeyedTable:
    """Overwrites the observation table with ``observations``, one row per shelter and day."""
    table = store.ensure_table(OBSERVATIONS)
    table.replace(_with_null_feed_position(observations))
    return table


def store_quarterly_indicators(store: Store, quarterly_forecasts: DataFrame) -> None:
    """Overwrites the quarterly indicator table. The yearly cache is unaffected."""
    means = quarterly_means(quarterly_forecasts, store.indicator_choice().used)
    store.ensure_table(quarterly_table(store.series())).replace(means)


def store_features(
    store: Store,
    observations: DataFrame,
    indicators: DataFrame,
    version: FeatureVersion = STANDARD_VERSION,
) -> KeyedTable:
    """Builds one version of the feature table from scratch. Other versions are unaffected.

    Saved models depend on a version's definition, so its number cannot be reused for another one.
    """
    spec = store.series()
    table = store.ensure_table(feature_table(spec, version))
    if (stored_version := FeatureVersion.of(table.read())) != version:
        raise SchemaError(
            f"The store already has {stored_version}; choose another number"
        )
    table.replace(build_features(observations, indicators, spec, version))
    return table


def rebuild_features(
    store: Store, version: FeatureVersion = STANDARD_VERSION
) -> KeyedTable:
    """Runs ``store_features`` on the stored observations and indicators."""
    observations = drop_null_shelters(
        store.table(OBSERVATIONS.name).read().drop(*FEED_POSITION_COLUMNS)
    )
    return store_features(store, observations, store.indicators(version), version)


def store_predictions(store: Store, prediction_log: DataFrame) -> KeyedTable:
    """Overwrites the prediction table with the latest logged prediction per shelter and day."""
    table = store.ensure_table(PREDICTIONS)
    table.replace(latest_predictions(prediction_log).withColumn(SCORE, lit(None)))
    return table


def import_history(
    store: Store, observations: DataFrame, raw_forecasts: DataFrame
) -> None:
    """Bootstraps the observations, indicator cache and features that the daily jobs require."""
    run_concurrently(
        store.spark,
        lambda: store_observations(store, observations),
        lambda: cache_indicators(store, raw_forecasts),
    )
    rebuild_features(store)
