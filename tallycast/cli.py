"""Command-line interface with one subcommand per schedulable job."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallycast.columns import SHELTER_ID
from tallycast.errors import TallycastError
from tallycast.models.boosting import DEFAULT_SETTINGS, BoostedModel, BoostingSettings
from tallycast.models.forecast import forecast
from tallycast.models.registry import ModelRegistry
from tallycast.operators.splits import SPLIT_KINDS
from tallycast.operators.versions import FeatureVersion
from tallycast.plans import backfill, corrections, daily, rollback, scoring, training
from tallycast.queries.catalog import QUERIES
from tallycast.queries.dataset import Dataset
from tallycast.reports import dashboard
from tallycast.runtime import build_session
from tallycast.series import LAG_1
from tallycast.sources.catalog import FEATURES, OBSERVATIONS, PREDICTIONS
from tallycast.sources.export import Site
from tallycast.sources.feed import read_answers
from tallycast.sources.forecasts import FORECAST_SCHEMA, read_forecasts
from tallycast.sources.logs import PREDICTION_LOG_SCHEMA, REPORT_SCHEMA
from tallycast.sources.store import Store
from tallycast.streaming import feed, forecasts, matching, predictions, reports
from tallycast.streaming.runner import await_all, read_files

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], None]

_CLI_OPTIONS = {
    "--store": {"required": True, "help": "root folder of the store"},
    "--data-dir": {"required": True, "help": "folder of the archived Parquet tables"},
    "--census-csv": {"required": True, "help": "the bulk census download"},
    "--forecast-csv": {"required": True, "help": "the download of economic forecasts"},
    "--answers": {
        "required": True,
        "help": "folder of the daily service's landed JSON answers",
    },
    "--reports": {
        "required": True,
        "help": "folder in which census reports land as Parquet",
    },
    "--forecasts": {
        "required": True,
        "help": "folder in which forecasts land as Parquet",
    },
    "--prediction-log": {
        "required": True,
        "help": "folder in which predictions land as Parquet",
    },
    "--output": {
        "help": "new folder for the result; without it the first rows are printed"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on faulty input instead of skipping it",
    },
    "--indicator": {
        "action": "append",
        "metavar": "LABEL",
        "help": "an indicator for a new store to use in place of the standard ones; repeatable",
    },
    "--site": {
        "nargs": 2,
        "type": int,
        "metavar": ("SHELTER_ID", "CITY_ID"),
        "help": "the files name no ids and hold only this series",
    },
    "--features-only": {"action": "store_true", "help": "do not score the new rows"},
    "--calendar-lags": {
        "action": "store_true",
        "help": "count lags in days, not in observations",
    },
    "--quarterly": {
        "metavar": "PARQUET",
        "help": "use these forecasts by quarter as indicators",
    },
    "--split": {
        "choices": SPLIT_KINDS,
        "default": "latest",
        "help": "which fifth to hold out",
    },
    "--change": {
        "action": "store_true",
        "help": "learn the daily change instead of the level",
    },
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "loads the day before",
    },
    "--released-on": {"required": True, "type": date.fromisoformat},
    "--trained-before": {"required": True, "type": date.fromisoformat},
    "--version": {"type": int, "default": 1},
    "--run-id": {"type": int, "required": True},
    "--new-version": {"type": int, "required": True},
    "--feature-version": {"type": int, "default": FEATURES.version},
    "--trees": {"type": int, "default": DEFAULT_SETTINGS.n_trees},
    "--depth": {"type": int, "default": DEFAULT_SETTINGS.max_depth},
    "--days": {"type": int, "default": 1, "help": "how far ahead to forecast"},
    "--interval": {
        "help": "such as '5 minutes'; without it the job stops once it has caught up"
    },
    "--files-per-batch": {"type": int},
    "table": {"help": "name of a stored table"},
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "one of the queries listed below",
    },
}
_MODEL_OPTIONS = ("--feature-version", "--trees", "--depth")
_STREAM_OPTIONS = ("--interval", "--files-per-batch")

_COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, options
        return job

    return register


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _get_site(args: Namespace) -> Site | None:
    return Site(*args.site) if args.site else None


def _load_active_model(store: Store, args: Namespace) -> BoostedModel | None:
    return None if args.features_only else ModelRegistry(store).load()


@_register_command(
    "backfill",
    "--store",
    "--census-csv",
    "--forecast-csv",
    "--strict",
    "--indicator",
    "--site",
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the two CSV downloads into the observation and feature tables."""
    backfill.run_backfill(
        Store(spark, args.store),
        args.census_csv,
        args.forecast_csv,
        strict=args.strict,
        labels=args.indicator,
        site=_get_site(args),
    )


@_register_command("import-archive", "--store", "--data-dir")
def _import_archive(spark: SparkSession, args: Namespace) -> None:
    """Set up a store from archived reports, forecasts, predictions and model runs."""
    store = Store(spark, args.store)
    dataset = Dataset(spark, args.data_dir)
    backfill.import_history(store, dataset.observations(), dataset.forecasts())
    backfill.store_predictions(store, dataset.prediction_log())
    ModelRegistry(store).import_runs(dataset.model_runs())


@_register_command(
    "train", "--store", "--version", "--split", "--change", *_MODEL_OPTIONS
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the stored features, then evaluate, save and register it."""
    store = Store(spark, args.store)
    features_df = store.table(FEATURES.name, args.feature_version).read()
    settings = BoostingSettings(args.trees, args.depth)
    base_col = LAG_1 if args.change else None
    training.train_model(
        features_df, ModelRegistry(store), args.version, settings, args.split, base_col
    )


@_register_command(
    "retrain", "--store", "--new-version", "--trained-before", *_MODEL_OPTIONS
)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a challenger and promote it if it beats the active model on data since the cutoff."""
    store = Store(spark, args.store)
    features_df = store.table(FEATURES.name, args.feature_version).read()
    challenger = {args.new_version: args.trained_before}
    settings = BoostingSettings(args.trees, args.depth)
    training.retrain_and_promote(
        features_df, ModelRegistry(store), challenger, settings
    ).show()


@_register_command("promote", "--store", "--version")
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Activate a saved model version, for example to roll back."""
    ModelRegistry(Store(spark, args.store)).promote(args.version)


@_register_command("withdraw-run", "--store", "--prediction-log", "--run-id")
def _rollback_run(spark: SparkSession, args: Namespace) -> None:
    """Remove a run's logged predictions from the table and restore the ones it overwrote."""
    log_df = spark.read.schema(PREDICTION_LOG_SCHEMA).parquet(args.prediction_log)
    rollback.withdraw_run(Store(spark, args.store), log_df, args.run_id)


@_register_command(
    "daily", "--store", "--answers", "--site", "--run-date", "--features-only"
)
def _daily(spark: SparkSession, args: Namespace) -> None:
    """Store yesterday's features and their predictions."""
    store = Store(spark, args.store)
    daily.receive_answers(
        store, feed.stream_answers(spark, args.answers, site=_get_site(args))
    )
    if model := _load_active_model(store, args):
        stored_df = scoring.run_daily_job(store, args.run_date, model)
    else:
        stored_df = daily.run_daily_update(store, args.run_date)
    log.info("The feed has supplied %d rows for the day", stored_df.count())


@_register_command("catch-up", "--store", "--answers", "--site")
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Recover from an outage by loading all days after each shelter's last stored date."""
    store = Store(spark, args.store)
    daily_df = daily.ingest_answers(
        store, read_answers(spark, args.answers, _get_site(args))
    )
    log.info("Stored %d feature rows", daily.catch_up(store, daily_df).count())


@_register_command("correct", "--store", "--answers", "--site")
def _apply_corrections(spark: SparkSession, args: Namespace) -> None:
    """Apply late-arriving and corrected records to the observations and affected feature rows."""
    store = Store(spark, args.store)
    daily_df = daily.ingest_answers(
        store, read_answers(spark, args.answers, _get_site(args))
    )
    log.info(
        "Changed %d feature rows",
        corrections.apply_corrections(store, daily_df).count(),
    )


@_register_command(
    "refresh-indicators",
    "--store",
    "--forecast-csv",
    "--released-on",
    "--strict",
    "--site",
)
def _refresh_indicators(spark: SparkSession, args: Namespace) -> None:
    """Refresh the indicator cache and affected feature rows after a forecast release."""
    city_id = Site(*args.site).city_id if args.site else None
    store = Store(spark, args.store)
    raw_df = read_forecasts(spark, args.forecast_csv, city_id)
    backfill.check_forecasts(store, raw_df, strict=args.strict)
    rewritten_df = corrections.refresh_indicators(store, raw_df, args.released_on)
    log.info("Rewrote %d feature rows", rewritten_df.count())


@_register_command(
    "rebuild-features", "--store", "--feature-version", "--calendar-lags", "--quarterly"
)
def _rebuild_features(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a version of the feature table from the stored observations."""
    store = Store(spark, args.store)
    version = FeatureVersion(
        args.feature_version, args.calendar_lags, bool(args.quarterly)
    )
    if args.quarterly:
        backfill.store_quarterly_indicators(store, spark.read.parquet(args.quarterly))
    log.info(
        "Stored %d feature rows",
        backfill.rebuild_features(store, version).read().count(),
    )


@_register_command("predict", "--store")
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score every row of the active model's feature version that has no prediction yet."""
    store = Store(spark, args.store)
    model = ModelRegistry(store).load()
    scoring.predict_missing(
        store, store.table(FEATURES.name, model.features.number).read(), model
    )


@_register_command("score-new-days", "--store", "--answers", "--site", "--version")
def _score_new_days(spark: SparkSession, args: Namespace) -> None:
    """Score days that are not stored yet, using a model of any feature version."""
    store = Store(spark, args.store)
    model = ModelRegistry(store).load(args.version)
    daily_df = daily.ingest_answers(
        store, read_answers(spark, args.answers, _get_site(args))
    )
    log.info("Scored %d days", scoring.score_new_days(store, daily_df, model).count())


@_register_command("restate", "--store")
def _update_actuals(spark: SparkSession, args: Namespace) -> None:
    """Update the actual counts in the prediction table from the stored observations."""
    store = Store(spark, args.store)
    restated_df = corrections.restate_actuals(
        store, store.table(OBSERVATIONS.name).read()
    )
    log.info("Restated %d predictions", restated_df.count())


@_register_command("forecast", "--store", "--days", "--output")
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast the days after each shelter's last observation."""
    store = Store(spark, args.store)
    observations_df = store.table(OBSERVATIONS.name).read()
    model = ModelRegistry(store).load()
    indicators = store.indicators(model.features)
    _write_or_show(
        forecast(observations_df, indicators, model, args.days, store.series()),
        args.output,
    )


@_register_command("dashboard", "--store", "--output")
def _build_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build the headline metric and chart tables from the stored predictions."""
    store = Store(spark, args.store)
    predictions_df = store.table(PREDICTIONS.name).read()
    shelters_df = store.table(OBSERVATIONS.name).read().select(SHELTER_ID).distinct()
    tables = {
        "headlines": dashboard.headlines(
            predictions_df, shelters_df, datetime.now(UTC).replace(tzinfo=None)
        ),
        "comparison_series": dashboard.comparison_series(predictions_df),
        "city_trend": dashboard.city_trend(predictions_df),
    }
    for name, df in tables.items():
        _write_or_show(df, args.output and f"{args.output}/{name}")


@_register_command(
    "stream-feed", "--store", "--answers", "--site", "--features-only", *_STREAM_OPTIONS
)
def _stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Update features and predictions as API responses arrive."""
    store = Store(spark, args.store)
    responses_df = feed.stream_answers(
        spark, args.answers, args.files_per_batch, _get_site(args)
    )
    await_all(
        feed.follow_feed(
            store, responses_df, _load_active_model(store, args), args.interval
        )
    )


@_register_command("stream-forecasts", "--store", "--forecasts", *_STREAM_OPTIONS)
def _stream_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Update the indicator cache as forecasts arrive."""
    forecasts_df = read_files(
        spark, args.forecasts, FORECAST_SCHEMA, args.files_per_batch
    )
    store = Store(spark, args.store)
    await_all(forecasts.follow_forecasts(store, forecasts_df, args.interval))
    store.publish_indicator_cache()


@_register_command(
    "stream-monitors", "--store", "--reports", "--prediction-log", *_STREAM_OPTIONS
)
def _stream_monitors(spark: SparkSession, args: Namespace) -> None:
    """Keep current reports, spells, headlines, weekly errors and matched actuals up to date."""
    store = Store(spark, args.store)
    reports_df = read_files(spark, args.reports, REPORT_SCHEMA, args.files_per_batch)
    predictions_df = read_files(
        spark, args.prediction_log, PREDICTION_LOG_SCHEMA, args.files_per_batch
    )
    await_all(
        reports.follow_current_reports(store, reports_df, args.interval),
        reports.follow_spells(store, reports_df, args.interval),
        predictions.follow_headlines(store, predictions_df, args.interval),
        predictions.follow_weekly_errors(store, predictions_df, args.interval),
        matching.follow_matches(store, predictions_df, reports_df, args.interval),
    )


@_register_command("compact", "--store", "table", "--version")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's batches into one base snapshot and list the superseded directories."""
    table = Store(spark, args.store).table(args.table, args.version)
    table.compact()
    print(*table.superseded_paths(), sep="\n")


@_register_command("query", "query", "--data-dir", "--output")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report or job over a folder of archived tables."""
    _write_or_show(QUERIES[args.query](spark, args.data_dir), args.output)


def _format_query_list() -> str:
    return "queries:" + "".join(
        f"\n  {name}\n      {job.__doc__}" for name, job in QUERIES.items()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallycast", description="Shelter census forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            epilog=_format_query_list() if "query" in options else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, reusing the ``spark`` session if provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.job(spark or build_session(), args)
    except TallycastError as error:
        log.error("%s", error)
        return 1
    return 0
