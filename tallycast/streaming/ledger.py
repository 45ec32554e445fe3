"""Deduplicate redelivered events, no matter how late they arrive.

Streaming ``dropDuplicates`` can only guarantee this by keeping every ID in the state store
indefinitely, and it shuffles all duplicates of an event to one task. A ledger tracks seen events in
a Parquet table instead. Each micro-batch reads only the dates it touches, and its duplicates are
combined map-side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallycast.sources.catalog import BATCH
from tallycast.sources.keyed_table import KeyedTable, TableSpec


def ledger_spec(name: str, schema_ddl: str, event_id: str, day: str) -> TableSpec:
    """Build the ledger spec for an event schema. Events that share an ID must be identical."""
    return TableSpec(
        name=name,
        description="Each distinct event of a stream, with the micro-batch that first brought it.",
        columns=f"{schema_ddl}, {BATCH} bigint",
        key=(event_id, day),
        event_time=day,
    )


def record_new_events(
    ledger: KeyedTable, events: DataFrame, batch_id: int
) -> DataFrame:
    """Record and return events not seen in an earlier batch. A replay returns the same events."""
    key_cols = list(ledger.spec.key)
    seen_events = ledger.read_days_of(events, reconcile=False).filter(
        col(BATCH) < batch_id
    )
    new_events = events.dropDuplicates(key_cols).join(
        seen_events, key_cols, "left_anti"
    )
    return ledger.load(new_events.withColumn(BATCH, lit(batch_id))).drop(BATCH)
