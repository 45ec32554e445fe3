"""Incrementally update the indicator cache as economic forecasts are published."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tallycast.functions.labels import quoted
from tallycast.operators.indicators import yearly_totals
from tallycast.runtime import materialize
from tallycast.sources.catalog import BATCH, INDICATOR_CACHE
from tallycast.sources.forecasts import usable_forecasts
from tallycast.sources.store import Store
from tallycast.streaming.runner import start


def follow_forecasts(
    store: Store, forecasts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the cached sums and counts, upserting only the affected rows.

    The stream builds on the existing cache, so its source should contain only forecasts that have
    not already been loaded. Each row stores the ID of the batch that last wrote it, which makes
    replays idempotent.
    """
    cache = store.indicator_cache()
    labels = store.indicator_choice().requested
    key_cols = list(cache.spec.key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(yearly_totals(batch_df, labels)).alias("added")
        stored_totals = cache.read(among=batch_totals.select(*key_cols)).alias("stored")
        sum_exprs = (
            sum(
                zeroifnull(f"{alias}.{quoted(name)}") for alias in ("added", "stored")
            ).alias(name)
            for name in batch_totals.drop(*key_cols).columns
        )
        pending_df = batch_totals.join(stored_totals, key_cols, "left").filter(
            ~col(BATCH).eqNullSafe(batch_id)
        )
        cache.load(pending_df.select(*key_cols, *sum_exprs, lit(batch_id).alias(BATCH)))

    return start(
        store, INDICATOR_CACHE, usable_forecasts(forecasts), process_batch, interval
    )
