"""Match each streamed prediction to the census reports received within a time window of it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tallycast.columns import (
    CHILDREN,
    CENSUS_DATE,
    PREDICTED,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.operators.features import all_not_null
from tallycast.runtime import run_concurrently
from tallycast.sources.catalog import BATCH
from tallycast.sources.keyed_table import TableSpec
from tallycast.sources.store import Store
from tallycast.streaming.ledger import record_new_events, ledger_spec
from tallycast.streaming.runner import start

MAX_TIME_DIFFERENCE = timedelta(days=7)

# Limits on the rows one task joins for a single shelter and date, and on the number of salted keys.
_PREDICTIONS_PER_TILE = 100
_REPORTS_PER_TILE = 100_000
_MAX_SKEWED_DAYS = 10_000
_JOIN_KEY = [*SHELTER_DATE_KEY, "bucket"]

MATCHES = TableSpec(
    name="matched_actuals",
    description="Each prediction with every report on its day that arrived within a week of it.",
    columns=(
        f"prediction_id bigint, report_id bigint, {SHELTER_ID} bigint, {CENSUS_DATE} date, "
        "predicted bigint, actual bigint, error bigint"
    ),
    key=("prediction_id", "report_id"),
)
_PREDICTION_LEDGER = ledger_spec(
    "matched_predictions_ledger",
    f"prediction_id bigint, {SHELTER_ID} bigint, {CENSUS_DATE} date, predicted bigint, "
    "written_at timestamp_ntz",
    event_id="prediction_id",
    day=CENSUS_DATE,
)
_REPORT_LEDGER = ledger_spec(
    "matched_reports_ledger",
    f"report_id bigint, {SHELTER_ID} bigint, {CENSUS_DATE} date, actual bigint, received_at timestamp_ntz",
    event_id="report_id",
    day=CENSUS_DATE,
)


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_date(timestamp.cast("date")) / (2 * MAX_TIME_DIFFERENCE.days))


def _salt_skewed_keys(
    predictions: DataFrame, reports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``row`` and ``column`` salts so that each pair sharing a join key matches exactly once.

    Only the most skewed keys are split into tiles, which bounds the broadcast size. All other keys
    use a single tile.
    """
    combined_df = predictions.unionByName(reports, allowMissingColumns=True)
    salt_counts = combined_df.groupBy(*_JOIN_KEY).agg(
        ceil(count("prediction_id") / _PREDICTIONS_PER_TILE).alias("rows"),
        ceil(count("report_id") / _REPORTS_PER_TILE).alias("columns"),
    )
    num_tiles = col("rows") * col("columns")
    skewed_keys = (
        salt_counts.filter(num_tiles > 1)
        .orderBy(num_tiles.desc(), *_JOIN_KEY)
        .limit(_MAX_SKEWED_DAYS)
    )

    def add_salts(
        events: DataFrame, id_col: str, hashed_salt: str, exploded_salt: str
    ) -> DataFrame:
        joined_df = events.join(broadcast(skewed_keys), _JOIN_KEY, "left").fillna(
            1, ["rows", "columns"]
        )
        return joined_df.select(
            *events.columns,
            pmod(xxhash64(id_col), f"{hashed_salt}s").alias(hashed_salt),
            explode(sequence(lit(0), col(f"{exploded_salt}s") - 1)).alias(
                exploded_salt
            ),
        )

    return (
        add_salts(predictions, "prediction_id", "row", "column"),
        add_salts(reports, "report_id", "column", "row"),
    )


def match_predictions_to_reports(
    predictions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Range-join deduplicated predictions and reports to produce ``MATCHES`` rows.

    A prediction's time window spans exactly two buckets, and the bucket is part of the join key.
    Even for a date with many reports, each prediction is therefore only compared with nearby ones.
    """
    window_start = col("written_at") - lit(MAX_TIME_DIFFERENCE)
    window_end = col("written_at") + lit(MAX_TIME_DIFFERENCE)
    window_buckets = explode(
        array(_time_bucket(window_start), _time_bucket(window_end))
    )
    salted_predictions, salted_reports = _salt_skewed_keys(
        predictions.withColumn("bucket", window_buckets),
        reports.withColumn("bucket", _time_bucket(col("received_at"))),
    )
    return (
        salted_predictions.join(salted_reports, [*_JOIN_KEY, "row", "column"])
        .filter(col("received_at").between(window_start, window_end))
        .select(*MATCHES.key, *SHELTER_DATE_KEY, "predicted", "actual")
        .withColumn("error", col("predicted") - col("actual"))
    )


def follow_matches(
    store: Store, log: DataFrame, reports: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``MATCHES``, writing each pair in the micro-batch where its later row arrives.

    A matching row can arrive arbitrarily late, so a stream-stream join could never evict its state.
    Both sides are stored in ledgers instead, which also allows skewed keys to be salted.
    """
    table = store.ensure_table(MATCHES)
    prediction_ledger = store.ensure_table(_PREDICTION_LEDGER)
    report_ledger = store.ensure_table(_REPORT_LEDGER)
    prediction_events = log.filter(isnotnull(PREDICTED)).select(
        "prediction_id",
        *SHELTER_DATE_KEY,
        col(PREDICTED).alias("predicted"),
        "written_at",
    )
    report_events = reports.filter(all_not_null((*SHELTER_DATE_KEY, CHILDREN))).select(
        "report_id", *SHELTER_DATE_KEY, col(CHILDREN).alias("actual"), "received_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_report = isnotnull("report_id")
        batch_predictions = batch_df.filter(~is_report).select(
            *prediction_events.columns
        )
        batch_reports = batch_df.filter(is_report).select(*report_events.columns)
        new_predictions, new_reports = run_concurrently(
            store.spark,
            lambda: record_new_events(prediction_ledger, batch_predictions, batch_id),
            lambda: record_new_events(report_ledger, batch_reports, batch_id),
        )
        all_predictions, all_reports = run_concurrently(
            store.spark,
            lambda: prediction_ledger.read_days_of(new_reports, reconcile=False),
            lambda: report_ledger.read_days_of(new_predictions, reconcile=False),
        )
        prior_predictions = all_predictions.filter(col(BATCH) < batch_id)
        table.upsert(
            match_predictions_to_reports(new_predictions, all_reports).unionByName(
                match_predictions_to_reports(prior_predictions, new_reports)
            )
        )

    events = prediction_events.unionByName(report_events, allowMissingColumns=True)
    return start(store, MATCHES.name, events, process_batch, interval)
