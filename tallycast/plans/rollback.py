"""Rolls back a model run's writes to the prediction table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from tallycast.columns import SCORE, SHELTER_DATE_KEY
from tallycast.runtime import materialize, small_frame
from tallycast.sources.catalog import PREDICTIONS
from tallycast.sources.keyed_table import TableSpec
from tallycast.sources.logs import latest_predictions
from tallycast.sources.store import Store

WITHDRAWN_RUNS = TableSpec(
    name="withdrawn_runs",
    description="The model runs whose predictions no later rollback may bring back.",
    columns="run_id bigint",
    key=("run_id",),
)


def withdraw_run(store: Store, prediction_log: DataFrame, run_id: int) -> None:
    """Rolls back a run's predictions without restoring any from previously withdrawn runs.

    Each of the run's rows reverts to the latest remaining logged prediction, or is deleted if there
    is none. This is a single write, so an interrupted job leaves the predictions unchanged, and
    rerunning a completed job is a no-op.
    """
    predictions = store.table(PREDICTIONS.name)
    withdrawn_runs = store.ensure_table(WITHDRAWN_RUNS)
    withdrawn_runs.upsert(small_frame(store.spark, [(run_id,)], WITHDRAWN_RUNS.columns))
    affected_keys = materialize(
        predictions.read().filter(col("run_id") == run_id).select(*SHELTER_DATE_KEY)
    )
    if affected_keys.isEmpty():
        return
    withdrawn_ids = [row.run_id for row in withdrawn_runs.read().collect()]
    remaining_log = prediction_log.filter(
        isnull("run_id") | ~col("run_id").isin(withdrawn_ids)
    )
    restored = latest_predictions(remaining_log).join(
        affected_keys, list(SHELTER_DATE_KEY), "left_semi"
    )
    predictions.upsert(restored.withColumn(SCORE, lit(None)), deleted=affected_keys)
