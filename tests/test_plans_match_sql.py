"""Check that every plan with a reference SQL query returns the same rows as that query."""

import inspect
import re

import pytest

from tastemill.plans import all_plans
from tests.support import assert_same_rows, get_physical_plan
from tests.world import run_duckdb_query

CASES = [
    pytest.param(plan, statement, id=name)
    for name, plan in all_plans().items()
    if (statement := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("plan", "statement"), CASES)
def test_plan_matches_sql_on_edge_cases(spark, world, strategy, plan, statement):
    expected = run_duckdb_query(world.folder, statement)
    assert expected.num_rows > 0
    result = plan(spark, world.folder)
    assert_same_rows(result.toArrow(), expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
