"""Streaming jobs that consume the prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    isnotnull,
    lit,
    sequence,
    sqrt,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallycast.columns import (
    CHILDREN,
    CENSUS_DATE,
    PREDICTED,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.functions.dates import format_date, format_timestamp
from tallycast.operators.latest import latest_per_key
from tallycast.reports.accuracy import ERROR, with_errors
from tallycast.sources.catalog import BATCH, columns_ddl
from tallycast.sources.keyed_table import TableSpec
from tallycast.sources.store import Store
from tallycast.streaming.ledger import record_new_events, ledger_spec
from tallycast.streaming.runner import start

HEADLINES = TableSpec(
    name="headlines",
    description="The current prediction for each shelter's newest predicted day.",
    columns=(
        f"{SHELTER_ID} bigint, date string, predicted_children bigint, actual_children bigint, "
        "last_updated string"
    ),
    key=(SHELTER_ID,),
)

WINDOW_DAYS = 7
WINDOW_METRICS = ("n", "bias", "mae", "rmse")
_SUM_COLUMNS = ("error_sum", "absolute_sum", "squared_sum")

WEEKLY_ERRORS = TableSpec(
    name="weekly_errors",
    description="Each model run's errors on the predictions written in a sliding week.",
    columns=(
        "run_id bigint, window_start date, n bigint, bias double, mae double, rmse double, "
        f"{columns_ddl(_SUM_COLUMNS, 'double')}, {BATCH} bigint"
    ),
    key=("run_id", "window_start"),
)
_ERROR_LEDGER = ledger_spec(
    "weekly_errors_ledger",
    f"prediction_id bigint, run_id bigint, {ERROR} bigint, written_on date",
    event_id="prediction_id",
    day="written_on",
)


def follow_headlines(
    store: Store, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``HEADLINES``. State is one row per shelter, never overwritten by an older date."""
    table = store.ensure_table(HEADLINES)
    predictions = log.select(
        *SHELTER_DATE_KEY, "prediction_id", PREDICTED, CHILDREN, "written_at"
    )
    latest_df = latest_per_key(
        predictions, [SHELTER_ID], [CENSUS_DATE, "prediction_id"]
    ).select(
        SHELTER_ID,
        format_date(col(CENSUS_DATE)).alias("date"),
        col(PREDICTED).alias("predicted_children"),
        col(CHILDREN).alias("actual_children"),
        format_timestamp(col("written_at")).alias("last_updated"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.load(batch_df)

    return start(store, HEADLINES.name, latest_df, process_batch, interval)


def follow_weekly_errors(
    store: Store, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``WEEKLY_ERRORS`` over sliding windows that start each midnight and never close.

    The errors of each micro-batch's new predictions are added to the stored sums. Each window
    stores the ID of the batch that last wrote it, which makes replays idempotent.
    """
    table = store.ensure_table(WEEKLY_ERRORS)
    ledger = store.ensure_table(_ERROR_LEDGER)
    key_cols = list(WEEKLY_ERRORS.key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = _sum_errors_by_window(
            record_new_events(ledger, batch_df, batch_id)
        ).alias("added")
        sum_exprs = (
            (col(f"added.{name}") + zeroifnull(f"stored.{name}")).alias(name)
            for name in ("n", *_SUM_COLUMNS)
        )
        totals = (
            batch_totals.join(table.read().alias("stored"), key_cols, "left")
            .filter(~col(BATCH).eqNullSafe(batch_id))
            .select(*key_cols, *sum_exprs, lit(batch_id).alias(BATCH))
        )
        bias, mae, mse = (col(name) / col("n") for name in _SUM_COLUMNS)
        table.load(totals.withColumns({"bias": bias, "mae": mae, "rmse": sqrt(mse)}))

    events = with_errors(log.filter(isnotnull("run_id"))).select(
        "prediction_id",
        "run_id",
        ERROR,
        col("written_at").cast("date").alias("written_on"),
    )
    return start(store, WEEKLY_ERRORS.name, events, process_batch, interval)


def _sum_errors_by_window(errors: DataFrame) -> DataFrame:
    """Sum errors per run and sliding window, pre-aggregating by day to explode fewer rows."""
    error = col(ERROR).cast("double")
    terms = dict(
        zip(
            ("n", *_SUM_COLUMNS),
            (lit(1), error, F.abs(error), error * error),
            strict=True,
        )
    )
    window_starts = sequence(date_sub("written_on", WINDOW_DAYS - 1), "written_on")
    return (
        errors.groupBy("run_id", "written_on")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .withColumn("window_start", explode(window_starts))
        .groupBy(*WEEKLY_ERRORS.key)
        .agg(*(F.sum(name).alias(name) for name in terms))
    )
