"""Model explainability: global feature importances and per-prediction feature contributions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallycast.columns import SCORE
from tallycast.functions.dates import CALENDAR_FIELDS
from tallycast.models.boosting import BoostedModel
from tallycast.models.trees import input_matrix
from tallycast.operators.schema import require_columns
from tallycast.operators.versions import FeatureVersion
from tallycast.runtime import small_frame
from tallycast.series import SHELTER_SERIES, SeriesSpec

TOP_INPUTS = 5


def ranked_importances(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Return each feature's importance (share of total gain), rank and top-five flag."""
    rows = [
        (name, importance, rank, rank <= TOP_INPUTS)
        for rank, (name, importance) in enumerate(model.importances(), start=1)
    ]
    return small_frame(
        spark, rows, "feature string, importance double, rank int, top_five boolean"
    )


def tree_summaries(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Return each tree's split count, root split feature and range of leaf values."""
    trees = model.to_trees(spark)
    rows = []
    for tree_number, (feature, threshold, value) in enumerate(
        zip(*trees, strict=True), start=1
    ):
        n_splits = int(np.isfinite(threshold).sum())
        root_feature = model.inputs[feature[0]] if n_splits else None
        leaves = value[len(threshold) :]
        rows.append((tree_number, n_splits, root_feature, leaves.min(), leaves.max()))
    schema = (
        "tree int, n_splits int, first_input string, min_leaf double, max_leaf double"
    )
    return small_frame(spark, rows, schema)


def explain_scores(
    features: DataFrame, model: BoostedModel, spec: SeriesSpec = SHELTER_SERIES
) -> DataFrame:
    """Decompose each row's score into a ``baseline`` and one ``from_<input>`` column per feature.

    Each split on the row's decision path attributes its change in expected score to the split
    feature, so the baseline and contributions sum to the score. ``economy``, ``season`` and
    ``recent_counts`` total the contributions of the indicators, calendar fields and lags. The trees
    are serialized in the task closure; their size is fixed by the model's settings.
    """
    require_columns(features, model.inputs, "The model's input")
    model.require_features(FeatureVersion.of(features))
    inputs, row_key = model.inputs, list(spec.row_key)
    contribution_cols = [f"from_{name}" for name in inputs]
    trees = model.to_trees(features.sparkSession)
    is_base = [name == model.base for name in inputs]
    if not model.is_fitted:
        features = features.limit(0)

    def compute_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = input_matrix(batch, inputs)
            contributions = trees.contributions(values) + values * is_base
            columns = [*batch.select(row_key).columns, *contributions.T]
            yield pa.record_batch(columns, names=[*row_key, *contribution_cols])

    def sum_contributions(names):
        return sum((col(f"from_{name}") for name in names if name in inputs), lit(0.0))

    schema = features.select(
        *row_key, *(lit(0.0).alias(name) for name in contribution_cols)
    ).schema
    baseline = lit(float(trees.value[:, 0].sum()))
    return (
        features.select(*row_key, *inputs)
        .mapInArrow(compute_contributions, schema.toNullable())
        .select(
            *row_key,
            (baseline + sum_contributions(inputs)).alias(SCORE),
            baseline.alias("baseline"),
            sum_contributions(spec.indicators).alias("economy"),
            sum_contributions(CALENDAR_FIELDS).alias("season"),
            sum_contributions(spec.lag_names).alias("recent_counts"),
            *contribution_cols,
        )
    )
