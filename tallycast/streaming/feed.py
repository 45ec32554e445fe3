"""Incrementally update features, and optionally predictions, as service responses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from tallycast.models.boosting import BoostedModel
from tallycast.operators.versions import STANDARD_VERSION
from tallycast.plans.corrections import Revision
from tallycast.plans.daily import ingest_answers
from tallycast.plans.scoring import predict
from tallycast.sources.catalog import FEATURES, PREDICTIONS
from tallycast.sources.export import Site
from tallycast.sources.feed import load_answers
from tallycast.sources.store import Store
from tallycast.streaming.runner import file_reader, start


def stream_answers(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    site: Site | None = None,
) -> DataFrame:
    """Stream service responses from JSON files in ``path`` and its subdirectories."""
    return load_answers(file_reader(spark, files_per_batch), path, site)


def follow_feed(
    store: Store,
    answers: DataFrame,
    model: BoostedModel | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert new, late and corrected observations and recompute the affected feature rows.

    The stored observations are the only state, so there is no watermark and late data is never
    dropped. If ``model`` is given, every affected row that came from the feed is rescored, or its
    prediction is deleted if its features have become incomplete.
    """
    if model:
        model.require_features(STANDARD_VERSION)
    features_table = store.table(FEATURES.name)
    predictions_table = store.ensure_table(PREDICTIONS) if model else None

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        revision = Revision(store, ingest_answers(store, batch_df))
        if revision.rows.isEmpty():
            return
        features_table.upsert(revision.features(), deleted=revision.incomplete())
        if model:
            feed_df = revision.rows.filter(isnotnull("fetch_id"))
            scored_df = predict(feed_df.filter(revision.is_complete), model)
            predictions_table.upsert(
                scored_df, deleted=feed_df.filter(~revision.is_complete)
            )
        revision.store_observations()

    return start(store, "feed", answers, process_batch, interval)
