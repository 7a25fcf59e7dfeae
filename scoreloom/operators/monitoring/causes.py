"""Failure analysis by scorer, missed fact and tool selection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.verdicts import stored_verdict
from scoreloom.operators.monitoring.examples import CASE
from scoreloom.operators.payloads import deduplicate_traces
from scoreloom.operators.scorers.tools import with_observed_tools
from scoreloom.operators.skew import top_n_per_group


def failure_causes(scores: DataFrame) -> DataFrame:
    """Compute the failure count, sole-cause failure count and share of failing cases per agent and scorer."""
    failure_counts = (
        scores.filter("pass_fail = 'fail'")
        .groupBy("agent_name", *CASE)
        .agg(F.expr("collect_set(scorer_name) AS scorers"))
        .selectExpr(
            "agent_name",
            "size(scorers) = 1 AS alone",
            "posexplode(scorers) AS (index, scorer_name)",
        )
        .groupBy("agent_name", "scorer_name")
        .agg(
            F.expr("count(*) AS n_failed"),
            F.expr("count_if(alone) AS n_sole"),
            F.expr("count_if(index = 0) AS n_listed_first"),
        )
    )
    # Each failing case has exactly one scorer at index 0. Window partitions hold only one row per scorer.
    n_failing_cases = F.sum("n_listed_first").over(Window.partitionBy("agent_name"))
    return failure_counts.withColumn(
        "share_of_failures", F.col("n_failed") / n_failing_cases
    ).drop("n_listed_first")


def scorer_agreement(scores: DataFrame) -> DataFrame:
    """Compute the contingency table, agreement rate and Cohen's kappa for each pair of scorers.

    Cases are pre-aggregated by verdict pattern, so only the few distinct patterns are
    exploded into scorer pairs.
    """
    pattern_counts = (
        scores.filter("pass_fail IN ('pass', 'fail')")
        .withColumn("passed", stored_verdict())
        .groupBy(*CASE)
        .agg(
            F.expr("sort_array(collect_set(scorer_name)) AS voters"),
            F.expr("sort_array(collect_set(IF(passed, NULL, scorer_name))) AS against"),
        )
        .groupBy("voters", "against")
        .count()
    )
    cell_conditions = {"a": "a_passes AND b_passes", "b": "a_passes AND NOT b_passes"}
    cell_conditions |= {
        "c": "NOT a_passes AND b_passes",
        "d": "NOT a_passes AND NOT b_passes",
    }
    return (
        pattern_counts.selectExpr("*", "posexplode(voters) AS (index, scorer_a)")
        .selectExpr("*", "explode(slice(voters, index + 2, size(voters))) AS scorer_b")
        .withColumns(
            {
                f"{side}_passes": F.expr(f"NOT array_contains(against, scorer_{side})")
                for side in "ab"
            }
        )
        .groupBy("scorer_a", "scorer_b")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {cell}")
                for cell, condition in cell_conditions.items()
            )
        )
        .selectExpr(
            "scorer_a",
            "scorer_b",
            "a AS both_pass",
            "b AS only_a_passes",
            "c AS only_b_passes",
            "d AS both_fail",
            "(a + d) / (a + b + c + d) AS agreement",
            """try_divide(
                2 * (double(a) * d - double(b) * c), double(a + b) * (b + d) + double(a + c) * (c + d)
            ) AS kappa""",
        )
    )


def missed_facts(answer_coverage: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each agent's `top_n` most frequently missed facts, given deduplicated answers with fact coverage."""
    counts = (
        answer_coverage.selectExpr(
            "agent_name", "missed", "explode(array_distinct(expected)) AS fact"
        )
        .groupBy("agent_name", "fact")
        .agg(
            F.expr("count(*) AS n_expected"),
            F.expr("count_if(array_contains(missed, fact)) AS n_missed"),
        )
        .filter("n_missed > 0")
    )
    return top_n_per_group(
        counts, ["agent_name"], [F.desc("n_missed"), "fact"], top_n, "position"
    ).selectExpr(
        "agent_name",
        "fact",
        "position",
        "n_expected",
        "n_missed",
        "n_missed / n_expected AS miss_rate",
    )


def instrumented_traces(traces: DataFrame) -> DataFrame:
    """Return deduplicated traces that have a chat model or tool span, with the `tools` they called."""
    is_instrumented = "exists(spans, span -> span.span_type IN ('CHAT_MODEL', 'TOOL'))"
    return deduplicate_traces(with_observed_tools(traces.filter(is_instrumented)))


def tool_selection_accuracy(paired_traces: DataFrame) -> DataFrame:
    """Compute how often paired `instrumented_traces` called the expected tools, per agent and category."""
    tools_match = """size(wanted) = 0 OR IF(coalesce(spec.tool_match_mode, 'all') = 'all',
        size(array_except(wanted, tools)) = 0, arrays_overlap(wanted, tools))"""
    return (
        paired_traces.withColumn(
            "wanted", F.expr("array_compact(coalesce(spec.expected_tools, array()))")
        )
        .groupBy("agent_name", "category")
        .agg(
            F.expr("count(*) AS n_traces"),
            F.expr(f"count_if({tools_match}) AS n_satisfied"),
            F.expr("count_if(size(array_except(tools, wanted)) > 0) AS n_with_extra"),
        )
        .withColumn("accuracy", F.expr("n_satisfied / n_traces"))
    )
