"""Tests that every plan expressible in SQL returns the same rows as its equivalent DuckDB query."""

import pytest

from scoreloom.operators.skew import MAX_GROUP_ROWS_SETTING
from scoreloom.plans import sql
from scoreloom.plans.catalog import PLANS
from tests.comparison import assert_matches_sql, assert_same_rows

ORDERED_PLANS = [
    "agent_latency_cost_trend",
    "call_outcomes",
    "category_breakdown_latest",
    "example_regressions",
    "failing_examples_latest",
    "flaky_examples",
    "gate_incidents",
    "load_eval_set",
    "merge_eval_set",
    "release_comparison",
    "rolling_deviation",
    "run_summary",
    "run_trend",
]


@pytest.fixture(scope="module")
def folder(data):
    """Return the path to the dataset with extra nulls and duplicates, falling back to sf0.01."""
    return str(data / "odd" if (data / "odd").exists() else data / "sf0.01")


@pytest.mark.parametrize("plan", sql.names())
def test_plan_matches_sql_equivalent(spark, folder, plan):
    assert_matches_sql(PLANS[plan](spark, folder).toArrow(), plan, folder)


@pytest.mark.parametrize("plan", ORDERED_PLANS)
def test_splitting_large_groups_preserves_results(spark, folder, settings, plan):
    with settings({MAX_GROUP_ROWS_SETTING: 2}):
        assert_matches_sql(PLANS[plan](spark, folder).toArrow(), plan, folder)


@pytest.mark.parametrize(
    "plan", ["pair_results", "coverage_drift", "spend_report", "weather_lookup"]
)
def test_dates_are_utc_in_any_session_time_zone(spark, folder, settings, plan):
    with settings({"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert_matches_sql(PLANS[plan](spark, folder).toArrow(), plan, folder)


@pytest.mark.parametrize(
    "other",
    [
        [],
        [{"a": 1.001, "b": [1, 2]}],
        [{"a": None, "b": [1, 2]}],
        [{"a": 1.0, "b": [2, 1]}],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1.0, "b": [1, 2]}], other)
