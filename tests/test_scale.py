"""Tests for the query plans the library relies on at scale, and for results under those plans."""

import re
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from tallycast.columns import CHILDREN, SHELTER_DATE_KEY
from tallycast.functions.dates import timestamp_ntz_literal
from tallycast.operators.features import with_inputs
from tallycast.operators.lookup import salted_left_join
from tallycast.queries.catalog import QUERIES
from tallycast.reports.census_quality import summarize_revisions
from tallycast.runtime import checkpoint, materialize, small_frame
from tallycast.series import SeriesSpec
from tallycast.sources import logs
from tallycast.sources.keyed_table import TableSpec
from tallycast.streaming.matching import match_predictions_to_reports
from tests.compare import assert_matches_sql, assert_same_rows, rows_of


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "build_features",
        "point_in_time_indicators",
        "series_gaps",
        "prediction_intervals",
        "compare_model_runs",
        "linear_baseline",
        "smoothing_baseline",
        "census_revisions",
        "approx_reporting_shelters",
    ],
)
def test_plans_are_native_and_partitioned(spark, small_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_features_aggregate_reports_before_shuffle_and_use_one_window(
    spark, small_dir, plan_of
):
    features = QUERIES["build_features"](spark, small_dir)
    assert plan_of(features).count("Window ") == 1
    formatted_plan = plan_of(features, "formatted")
    assert "partial_max_by" in formatted_plan
    assert (
        "PushedFilters: [IsNotNull(shelter_id), IsNotNull(date_of_census)]"
        in formatted_plan
    )
    assert "received_at" not in formatted_plan


def test_salted_join_does_not_broadcast_replicated_lookup(spark, plan_of):
    cities = materialize(spark.range(50_000).selectExpr("id AS city", "0.5 AS value"))
    facts = spark.range(10).selectExpr("id", "id AS city")
    assert "Broadcast" not in plan_of(salted_left_join(facts, cities, ["city"], ["id"]))


@pytest.mark.parametrize("ward", [1, None])
def test_indicators_are_joined_on_region_and_year_of_each_row(spark, ward):
    spec = SeriesSpec(("ward",), "day", "beds", (), ("town",), ("wage",))
    wages = [(1, 2024, 1.0), (1, 2025, 2.0), (2, 2025, 3.0), (None, 2025, 4.0)]
    expected = [
        (ward, date(2024, 12, 31), 1, 1.0),
        (ward, date(2025, 1, 1), 1, 2.0),
        (ward, date(2025, 1, 2), 2, 3.0),
        (ward, date(2025, 1, 3), None, None),
        (ward, date(2026, 1, 1), 2, None),
        (ward, None, 2, None),
    ]
    daily_df = small_frame(
        spark, [row[:3] for row in expected], "ward int, day date, town int"
    )
    indicators = small_frame(spark, wages, "town int, join_year int, wage double")
    actual = with_inputs(daily_df, indicators, spec).select(*daily_df.columns, "wage")
    assert_same_rows(rows_of(actual), expected)


def test_unskewed_reports_are_aggregated_in_bounded_partitions(data, plan_of):
    n_reports = data.reports().filter(logs.has_shelter_day()).count()
    with patch.object(logs, "_MAX_REPORTS_PER_TASK", n_reports // 20):
        observations = data.observations()
    _, pre_shuffle_plan = plan_of(observations).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert observations.rdd.getNumPartitions() >= 20


def test_skewed_shelters_are_partially_aggregated_before_any_shuffle(data, plan_of):
    observations = logs.current_observations(data.reports(), crowded_from=30)
    assert "partial_max_by" in plan_of(observations).split("Exchange")[-1]
    assert_same_rows(rows_of(observations), rows_of(data.observations()))


def test_only_base_rows_matching_batch_keys_are_aggregated(spark, store):
    spec = TableSpec(
        "counts", "Test counts.", "id bigint, n bigint", ("id",), sequence="n"
    )
    table = store.ensure_table(spec)
    for size in (1_000, 2):
        table.load(spark.range(size).withColumn("n", lit(size)))
    plan = table.read()._jdf.queryExecution().optimizedPlan()
    matched_plan, unmatched_plan = (
        plan.children().apply(side).toString() for side in range(2)
    )
    assert re.search("Aggregate.*Join LeftSemi", matched_plan, re.DOTALL)
    assert "Join LeftAnti" in unmatched_plan and "Aggregate" not in unmatched_plan


@pytest.mark.parametrize("name", ["worst_predictions", "head_rows"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of, name):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, small_dir))
    )


@pytest.mark.usefixtures("cluster_sized_plans")
class TestWithoutBroadcasts:
    @pytest.mark.parametrize(
        "name",
        [
            "build_features",
            "point_in_time_indicators",
            "prediction_intervals",
            "split_ordered_pooled",
            "feature_drift",
            "census_revisions",
            "upsert_by_key",
        ],
    )
    def test_results_match_reference_sql(self, spark, awkward_dir, plan_of, name):
        result = QUERIES[name](spark, awkward_dir)
        assert "Broadcast" not in plan_of(result)
        assert_matches_sql(result, awkward_dir, name)

    @pytest.mark.parametrize("city", [1, None])
    def test_salted_join_distributes_hot_key_across_tasks(self, spark, city):
        facts = spark.range(8_000).withColumn("city", lit(city).cast("bigint"))
        cities = spark.range(3).selectExpr("id AS city", "id * 2 AS value")
        joined = salted_left_join(checkpoint(facts), cities, ["city"], ["id"])
        task_sizes = (
            joined.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        assert max(row["count"] for row in task_sizes.collect()) < 8_000 / 3

    def test_matching_uses_skew_join_for_hot_report_key(self, spark, plan_of):
        day = lit(date(2025, 3, 1))
        timestamp = timestamp_ntz_literal(datetime(2025, 3, 2))
        columns = ("id", floor(col("id") / 50_000), day, col("id") + 1, timestamp)
        reports = spark.range(50_000).select(*columns)
        predictions = spark.range(1).select(*columns)
        pairs = match_predictions_to_reports(
            predictions.toDF(
                "prediction_id", *SHELTER_DATE_KEY, "predicted", "written_at"
            ),
            reports.toDF("report_id", *SHELTER_DATE_KEY, "actual", "received_at"),
        )
        assert len(pairs.toArrow()) == 50_000
        assert "skew=true" in plan_of(pairs)

    def test_matching_distributes_key_skewed_on_both_sides_across_tasks(self, spark):
        spark.conf.set(
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1g"
        )
        day = lit(date(2025, 3, 1))
        timestamp = timestamp_ntz_literal(datetime(2025, 3, 2))
        events = materialize(
            spark.range(3_000).select("id", lit(1), day, lit(7), timestamp)
        )
        pairs = match_predictions_to_reports(
            events.toDF("prediction_id", *SHELTER_DATE_KEY, "predicted", "written_at"),
            events.toDF("report_id", *SHELTER_DATE_KEY, "actual", "received_at"),
        )
        task_sizes = (
            pairs.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        sizes = [row["count"] for row in task_sizes.collect()]
        assert sum(sizes) == 3_000**2 and max(sizes) < sum(sizes) / 3

    def test_build_features_shuffles_counts_once(self, spark, small_dir, plan_of):
        plan = plan_of(QUERIES["build_features"](spark, small_dir), "formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
        assert sum(CHILDREN in columns for columns in exchange_inputs) == 1

    def test_read_with_reuses_merge_shuffle_for_join(self, spark, store, plan_of):
        spec = TableSpec("counts", "Test counts.", "id bigint, n bigint", ("id",))
        table = store.ensure_table(spec)
        for rows in ([(1, 1), (2, 1), (3, 1)], [(3, 2), (4, 2)]):
            table.load(small_frame(spark, rows, spec.columns))
        notes = small_frame(
            spark, [(2, "a"), (3, "b"), (9, "c")], "id bigint, note string"
        )
        joined = table.read_with(notes)
        expected = table.read().join(notes, "id", "left")
        assert "Exchange" not in plan_of(joined).partition("Union")[0]
        assert_same_rows(rows_of(joined), rows_of(expected))

    def test_splitting_features_adds_no_shuffle(self, spark, small_dir, plan_of):
        plans = (
            plan_of(QUERIES[n](spark, small_dir))
            for n in ("build_features", "split_ordered")
        )
        assert len({plan.count("Exchange") for plan in plans}) == 1

    @pytest.mark.parametrize(
        ("per_task", "broadcast_days"), [(0, 10_000), (3, 10_000), (3, 1)]
    )
    def test_skewed_days_are_summarized_in_blocks(
        self, data, plan_of, per_task, broadcast_days
    ):
        result = summarize_revisions(data.reports(), per_task, broadcast_days)
        assert ("Broadcast" in plan_of(result)) == (broadcast_days > 1)
        assert_matches_sql(result, data.data_dir, "census_revisions")
