"""Example-level reports across runs: regressions, flakiness and scorecards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numbers import nan_to_null
from scoreloom.functions.verdicts import stored_verdict
from scoreloom.names import JUDGES
from scoreloom.operators.monitoring.trends import RUN_ORDER
from scoreloom.operators.skew import GroupOrdering

CASE = ("run_id", "example_id")
VERDICT_SCORERS = ("tool_fact_coverage", "latency_within_budget", *JUDGES)


def find_regressions(
    runs: DataFrame, results: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return failing examples whose previous non-null verdict was a pass, with the scorers that failed them."""
    regressions = _verdict_history(runs, results, ["agent_name"]).filter(
        "previous.passed AND NOT passed"
    )
    failures = _scorers_per_case(scores.filter("pass_fail = 'fail'"))
    return regressions.join(failures, list(CASE), "left").selectExpr(
        *CASE,
        "agent_name",
        "started_at",
        "previous.run_id AS previous_run_id",
        "git_sha != previous.git_sha AS code_changed",
        "coalesce(scorers, array()) AS failed_scorers",
    )


def find_flaky_examples(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return examples that both pass and fail on the same code revision, with their verdict flip rate."""
    revision_keys = ["agent_name", "git_sha"]
    return (
        _verdict_history(runs.filter("git_sha IS NOT NULL"), results, revision_keys)
        .groupBy(*revision_keys, "example_id")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("count_if(NOT passed) AS n_failed"),
            F.expr("count_if(passed != previous.passed) AS n_flips"),
        )
        .filter("n_flips > 0")
        .withColumn("flip_rate", F.expr("n_flips / (n_runs - 1)"))
    )


def build_scorecard(scores: DataFrame) -> DataFrame:
    """Pivot scores to one row per run and example, with pass/fail verdicts, coverage ratio and errored scorers.

    The few error rows are aggregated separately, so that the main aggregation stays a plain hash aggregate.
    """
    coverage_ratio = F.when(
        F.expr("scorer_name = 'tool_fact_coverage_ratio'"), nan_to_null("numeric_value")
    )
    scorecards = (
        scores.withColumn("passed", stored_verdict())
        .groupBy(*CASE)
        .agg(
            *(
                F.expr(f"min(IF(scorer_name = '{scorer}', passed, NULL)) AS {scorer}")
                for scorer in VERDICT_SCORERS
            ),
            F.min(coverage_ratio).alias("coverage_ratio"),
        )
    )
    errors = _scorers_per_case(scores.filter("value IS NULL"))
    return scorecards.join(errors, list(CASE), "left").selectExpr(
        *scorecards.columns, "coalesce(scorers, array()) AS errored_scorers"
    )


def _verdict_history(
    runs: DataFrame, results: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Return each example's verdict per run, with its `previous` verdict among runs with the same `partition_keys`."""
    verdicts = (
        results.filter("overall_pass IS NOT NULL")
        .groupBy(*CASE)
        .agg(F.expr("min(overall_pass) AS passed"))
        .join(runs.select("run_id", "agent_name", "started_at", "git_sha"), "run_id")
    )
    verdict = F.struct("run_id", "git_sha", "passed")
    return GroupOrdering([*partition_keys, "example_id"], RUN_ORDER, runs).looking_back(
        verdicts, 1, lambda window: {"previous": F.lag(verdict).over(window)}
    )


def _scorers_per_case(scores: DataFrame) -> DataFrame:
    return scores.groupBy(*CASE).agg(
        F.expr("sort_array(collect_set(scorer_name)) AS scorers")
    )
