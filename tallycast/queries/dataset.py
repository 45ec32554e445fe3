"""Access to the archived tables in a data directory and the derived tables shared by queries."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallycast.columns import (
    CITY_ID,
    FORECAST_LABEL,
    FORECAST_VALUE,
    FORECAST_YEAR,
    SHELTER_ID,
)
from tallycast.models.boosting import DEFAULT_SETTINGS, BoostedModel, BoostingSettings
from tallycast.models.registry import MODEL_RUNS, ModelRegistry
from tallycast.operators.features import build_features
from tallycast.operators.indicators import yearly_means
from tallycast.plans.backfill import import_history
from tallycast.plans.daily import receive_answers
from tallycast.plans.training import train_on_rows, training_rows
from tallycast.runtime import checkpoint_folder, run_concurrently
from tallycast.sources import feed, landing, logs
from tallycast.sources.export import export_observations, parse_lines, read_export
from tallycast.sources.files import Folder
from tallycast.sources.forecasts import (
    FORECAST_SCHEMA,
    read_forecasts,
    usable_forecasts,
)
from tallycast.sources.store import Store
from tallycast.streaming.feed import stream_answers

# Last date in the archive, used as the default date for the daily run.
RUN_DATE = date(2025, 12, 28)

_SHELTER_SCHEMA = (
    f"{SHELTER_ID} bigint, {CITY_ID} bigint, opened_on date, closed_on date"
)
_QUARTERLY_SCHEMA = (
    f"{CITY_ID} bigint, {FORECAST_YEAR} int, reference_quarter int, {FORECAST_LABEL} string, "
    f"{FORECAST_VALUE} double"
)


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    data_dir: str

    def _path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def reports(self) -> DataFrame:
        return self._read("census_reports", logs.REPORT_SCHEMA)

    def export(self) -> DataFrame:
        """The census download with all its columns, also those that no job uses."""
        return self.spark.read.parquet(self._path("census_export"))

    def answers(self) -> DataFrame:
        return self._read("census_feed", feed.ANSWER_SCHEMA)

    def forecasts(self) -> DataFrame:
        return self._read("economic_forecasts", FORECAST_SCHEMA)

    def forecast_download(self) -> DataFrame:
        """Read the forecasts with all columns, including those no job uses."""
        return self.spark.read.parquet(self._path("economic_forecasts"))

    def quarterly_forecasts(self) -> DataFrame:
        return self._read("quarterly_forecasts", _QUARTERLY_SCHEMA)

    def prediction_log(self) -> DataFrame:
        return self._read("prediction_log", logs.PREDICTION_LOG_SCHEMA)

    def shelters(self) -> DataFrame:
        return self._read("shelters", _SHELTER_SCHEMA)

    def model_runs(self) -> DataFrame:
        return self._read("model_runs", f"run_id bigint, {MODEL_RUNS.columns}")

    def landed_export(self) -> DataFrame:
        """The census download after a trip through CSV files."""
        return read_export(self.spark, landing.land_export(self.export()))

    def landed_forecasts(self) -> DataFrame:
        """Round-trip the forecasts through CSV landing files."""
        return read_forecasts(self.spark, landing.land_forecasts(self.forecasts()))

    def landed_answers(self) -> DataFrame:
        """Round-trip the feed responses through JSON landing files."""
        return feed.read_answers(self.spark, landing.land_answers(self.answers()))

    def observations(self, deal_by: Sequence[str] = (SHELTER_ID,)) -> DataFrame:
        return logs.current_observations(self.reports(), deal_by=deal_by)

    def exported_days(self) -> DataFrame:
        return export_observations(parse_lines(self.export()))

    def feed_days(self) -> DataFrame:
        return feed.feed_days(feed.parse_answers(self.answers()))

    def indicators(self) -> DataFrame:
        return yearly_means(usable_forecasts(self.forecasts()))

    def features(self) -> DataFrame:
        return build_features(self.observations(), self.indicators())

    def training_rows(self) -> DataFrame:
        """Materialize all feature rows with ``split`` and the columns for training and scoring."""
        return training_rows(self.features(), keep=[CITY_ID])

    def predictions(self) -> DataFrame:
        return logs.current_predictions(self.prediction_log())

    def store_with_history(self) -> Store:
        """Create a temporary store with the observations, indicator cache and features."""
        store = Store.temporary(self.spark)
        import_history(store, self.observations(), self.forecasts())
        return store

    def store_with_answers(self) -> Store:
        """Create a store like ``store_with_history`` and also ingest the landed feed responses."""
        store = Store.temporary(self.spark)

        def ingest_responses() -> None:
            landing_path = landing.land_answers(self.answers())
            receive_answers(store, stream_answers(self.spark, landing_path))

        load_history = partial(
            import_history, store, self.observations(), self.forecasts()
        )
        run_concurrently(self.spark, load_history, ingest_responses)
        return store

    def registry(self, settings: BoostingSettings = DEFAULT_SETTINGS) -> ModelRegistry:
        """Return this application's model registry, keyed by the input files and settings."""
        sources = [
            self._path(table) for table in ("census_reports", "economic_forecasts")
        ]
        cache_key = repr(
            [settings, *((path, Folder(self.spark, path).stamp()) for path in sources)]
        )
        name = f"models-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
        root = checkpoint_folder(self.spark).temporary_child(name)
        return ModelRegistry(Store(self.spark, root.path))

    def saved_model(
        self,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        get_rows: Callable[[], DataFrame] | None = None,
    ) -> BoostedModel:
        """Load the saved model, running the training job first if none exists.

        ``get_rows`` overrides ``training_rows`` when the caller can supply the rows more cheaply.
        """
        registry = self.registry(settings)
        if not registry.has(version=1):
            training_df = (get_rows or self.training_rows)()
            model = train_on_rows(training_df, registry, settings=settings).model
            if not model.is_fitted:
                return model
        return registry.load(version=1)

    def features_and_model(
        self, settings: BoostingSettings = DEFAULT_SETTINGS
    ) -> tuple[DataFrame, BoostedModel]:
        """Return the feature rows to score and ``saved_model``, building features only once."""
        is_trained = self.registry(settings).has(version=1)
        features_df = self.features() if is_trained else self.training_rows()
        return features_df, self.saved_model(settings, lambda: features_df)
