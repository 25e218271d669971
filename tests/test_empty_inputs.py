"""Tests that plans handle empty input tables."""

import inspect

import pytest

from tastemill.jobs.training import NoUsableModelError
from tastemill.plans import all_plans
from tests.support import assert_same_rows
from tests.world import run_duckdb_query, write_tables

PLANS_REQUIRING_BEST_MODEL = {"train_and_publish_model", "recommender_full_run"}
FIXED_ROW_COUNTS = {
    "als_grid_search": 8,
    "als_cross_validation": 5,
    "als_time_backtest": 4,
    "als_convergence_curve": 20,
    "als_learning_curve": 4,
    "train_without_shared_accounts": 1,
    "tune_on_sample_and_refit": 1,
    "retrain_and_promote": 1,
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", all_plans())
def test_plan_handles_empty_tables(spark, empty_folder, name):
    plan = all_plans()[name]
    if name in PLANS_REQUIRING_BEST_MODEL:
        with pytest.raises(NoUsableModelError):
            plan(spark, empty_folder)
    elif reference_sql := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None):
        assert_same_rows(
            plan(spark, empty_folder).toArrow(),
            run_duckdb_query(empty_folder, reference_sql),
        )
    else:
        assert len(plan(spark, empty_folder).collect()) == FIXED_ROW_COUNTS.get(name, 0)
