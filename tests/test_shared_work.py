"""Tests that queries which must first train a model reuse the intermediate results."""

from collections import Counter
from contextlib import ExitStack
from unittest.mock import patch

import pytest

from tallycast.models import growing
from tallycast.operators import features
from tallycast.plans import scoring
from tallycast.queries.catalog import QUERIES
from tallycast.sources import logs
from tests import awkward
from tests.compare import assert_same_rows, rows_of
from tests.helpers import FAST_BOOSTING_SETTINGS

_STEPS = {
    "features": (features, "with_inputs"),
    "observations": (logs, "current_observations"),
    "bins": (growing, "binned_blocks"),
    "missed_days": (scoring, "missed_days"),
}


@pytest.fixture
def untrained_dir(tmp_path) -> str:
    return awkward.write_tables(tmp_path, awkward.generate_tables())


@pytest.fixture
def builds_of(spark, untrained_dir):
    def count_step_calls(query_name: str) -> Counter:
        with ExitStack() as stack:
            spies = {
                step: stack.enter_context(
                    patch.object(*target, side_effect=getattr(*target))
                )
                for step, target in _STEPS.items()
            }
            QUERIES[query_name](spark, untrained_dir, settings=FAST_BOOSTING_SETTINGS)
        return Counter({step: spy.call_count for step, spy in spies.items()})

    return count_step_calls


@pytest.mark.parametrize(
    "name",
    [
        "predict_batch",
    ],
)
def test_training_and_scoring_share_one_feature_build(builds_of, name):
    assert builds_of(name)["features"] == 1


def test_newly_trained_and_saved_models_give_same_predictions(spark, untrained_dir):
    first, second = (
        QUERIES["predict_batch"](spark, untrained_dir, FAST_BOOSTING_SETTINGS)
        for _ in range(2)
    )
    assert first.dtypes == second.dtypes
    assert_same_rows(rows_of(first), rows_of(second))


@pytest.mark.parametrize("name", ["stream_daily_predictions"])
def test_training_reuses_stored_observations(builds_of, name):
    assert builds_of(name)["observations"] == 1
