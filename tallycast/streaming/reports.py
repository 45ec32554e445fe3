"""Streaming jobs that consume census reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tallycast.columns import CENSUS_DATE, SHELTER_ID, SHELTER_DATE_KEY
from tallycast.operators.latest import latest_per_key
from tallycast.runtime import materialize
from tallycast.sources.catalog import BATCH, OBSERVATION_DDL
from tallycast.sources.keyed_table import TableSpec
from tallycast.sources.logs import has_shelter_day
from tallycast.sources.store import Store
from tallycast.streaming.ledger import record_new_events, ledger_spec
from tallycast.streaming.runner import start

REPORT_SOURCE = "census_reports"

CURRENT_REPORTS = TableSpec(
    name="current_reports",
    description="The report with the greatest id for each shelter and day.",
    columns=f"{OBSERVATION_DDL}, report_id bigint, received_at timestamp_ntz",
    key=SHELTER_DATE_KEY,
    event_time=CENSUS_DATE,
    sequence="report_id",
)

REPORTING_SESSIONS = TableSpec(
    name="reporting_spells",
    description="Each shelter's unbroken spells of reporting, those still open included.",
    columns=(
        f"{SHELTER_ID} bigint, first_received timestamp_ntz, last_received timestamp_ntz, "
        f"n_reports bigint, latest_day date, {BATCH} bigint"
    ),
    key=(SHELTER_ID, "first_received"),
)
_SESSION_LEDGER = ledger_spec(
    "reporting_spells_ledger",
    f"report_id bigint, {SHELTER_ID} bigint, {CENSUS_DATE} date, received_at timestamp_ntz, received_on date",
    event_id="report_id",
    day="received_on",
)

SESSION_GAP = timedelta(hours=48)


def follow_current_reports(
    store: Store, reports: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert reports into ``CURRENT_REPORTS`` and quarantine those missing a shelter or date.

    The table resolves key conflicts by highest report id, so a batch never reads existing rows.
    """
    table = store.ensure_table(CURRENT_REPORTS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.quarantine(REPORT_SOURCE, batch_df.filter(~has_shelter_day()))
        valid_df = batch_df.filter(has_shelter_day()).select(*table.schema.names)
        table.load(latest_per_key(valid_df, SHELTER_DATE_KEY, ["report_id"]))

    return start(store, CURRENT_REPORTS.name, reports, process_batch, interval)


def follow_spells(
    store: Store, reports: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each shelter's reports into ``REPORTING_SESSIONS``.

    A gap longer than ``SESSION_GAP`` starts a new session. New reports are merged with their
    shelters' stored sessions, so a late report can extend a session or merge two. Each session
    records the id of the batch that last wrote it, which prevents double counting on replay.
    """
    table = store.ensure_table(REPORTING_SESSIONS)
    ledger = store.ensure_table(_SESSION_LEDGER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = materialize(
            _aggregate_daily_arrivals(record_new_events(ledger, batch_df, batch_id))
        )
        stored_df = materialize(table.read(among=arrivals_df.select(SHELTER_ID)))
        applied_df = stored_df.filter(col(BATCH) == batch_id).select(SHELTER_ID)
        arrivals_df, stale_df = (
            df.join(applied_df, SHELTER_ID, "anti") for df in (arrivals_df, stored_df)
        )
        sessions_df = _merge_sessions(arrivals_df.unionByName(stale_df.drop(BATCH)))
        table.upsert(sessions_df.withColumn(BATCH, lit(batch_id)), deleted=stale_df)

    received_on = col("received_at").cast("date").alias("received_on")
    events_df = reports.filter(isnotnull(SHELTER_ID)).select(
        "report_id", *SHELTER_DATE_KEY, "received_at", received_on
    )
    return start(store, REPORTING_SESSIONS.name, events_df, process_batch, interval)


def _aggregate_daily_arrivals(reports: DataFrame) -> DataFrame:
    """Pre-aggregate by shelter and arrival date; reports from one day always share a session."""
    daily_df = reports.groupBy(SHELTER_ID, "received_on").agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        count("*").alias("n_reports"),
        F.max(CENSUS_DATE).alias("latest_day"),
    )
    return daily_df.drop("received_on")


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each shelter's partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy(SHELTER_ID).orderBy("first_received")
    previous_end = F.max("last_received").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_received") > previous_end + lit(SESSION_GAP)
    return (
        sessions_df.withColumn("after_silence", is_new_session)
        .withColumn("spell", count_if("after_silence").over(window))
        .groupBy(SHELTER_ID, "spell")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("n_reports").alias("n_reports"),
            F.max("latest_day").alias("latest_day"),
        )
        .drop("spell")
    )
