"""Test monitoring reports on small synthetic histories, and compare sketch estimates with exact counts."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from scoreloom.operators.monitoring import sketches
from tests.rows import (
    after,
    index_by_key,
    collect_rows,
    result,
    run_plan,
    score,
    make_run_row,
)


def make_metric_runs(agent, metric, values):
    return [
        make_run_row(
            f"{agent}{index}",
            agent_name=agent,
            started_at=after(hours=index // 2),
            **{metric: value},
        )
        for index, value in enumerate(values)
    ]


def test_anomaly_detection_requires_nonzero_baseline_variance(store_of):
    pass_rates_by_agent = {
        "alone": [0.5],
        "pair": [0.9, 0.1],
        "constant": [0.1 + 0.2, 0.3, 0.3, 0.9],
        "edge": [0.1, 0.2, 0.3, 0.4],
        "window": [0.0, 0.9, None, math.nan, 0.8, 0.85, 0.5],
        "unmeasured": [0.9, 0.8, math.nan],
    }
    runs = [
        run
        for agent, rates in pass_rates_by_agent.items()
        for run in make_metric_runs(agent, "overall_pass_rate", rates)
    ]
    deviations = run_plan("deviation", store_of(eval_runs=runs))
    assert index_by_key(
        deviations, "agent_name", "pass_rate_delta", "pass_rate_is_anomalous"
    ) == {
        "pair": (pytest.approx(-0.8), False),
        "constant": (pytest.approx(0.6), False),
        "edge": (pytest.approx(0.2), False),
        "window": (pytest.approx(-0.35), True),
        "unmeasured": (None, False),
    }


def test_incidents_span_dry_runs_and_can_remain_open(store_of):
    runs = make_metric_runs("a", "overall_pass_rate", [0.5, 1.0, 0.5, None, 1.0, 0.5])
    runs[1]["notes"] = "run_type=dry_run"
    runs[2]["avg_cost_usd"] = 1.0
    incidents = run_plan("gate_incidents", store_of(eval_runs=runs))
    assert index_by_key(
        incidents, "first_run_id", "n_runs", "gates", "recovered_at"
    ) == {
        "a0": (2, ["avg_cost", "pass_rate"], after(hours=1)),
        "a5": (1, ["pass_rate"], None),
    }


def test_null_verdict_lowers_category_pass_rate_but_is_not_listed_as_failure(store_of):
    failed_results = [result("b", "x", False, category="c")] * 2 + [
        result("b", "y", False, category="c"),
        result("b", "z", False),
    ]
    results = [
        *failed_results,
        result("b", "p", True, latency_ms=math.nan),
        result("b", "n", None),
        result("a", "old", False),
    ]
    store = store_of(
        eval_runs=[make_run_row("a"), make_run_row("b")], eval_results=results
    )

    breakdown = index_by_key(
        run_plan("category_breakdown_latest", store),
        "category",
        "position",
        "pass_rate",
        "avg_latency_ms",
    )
    assert breakdown == {"c": (1, 0.0, None), None: (2, 1 / 3, None)}
    positions = sorted(
        (row["position"], row["example_id"])
        for row in run_plan("failing_examples_latest", store)
    )
    assert positions == [(1, "z"), (2, "x"), (2, "x"), (4, "y")]


def test_audit_reports_each_type_of_integrity_violation(store_of):
    store = store_of(
        eval_runs=[
            make_run_row("damaged", num_examples=5),
            make_run_row("sound", num_examples=1, run_date=None),
        ],
        eval_results=[result("damaged", "a")] * 2
        + [
            result("damaged", "b", run_date=after(days=1).date()),
            result("sound", "a"),
        ],
        eval_scores_long=[
            score(run_id, example_id, "tone", None)
            for run_id, example_id in [("damaged", "a"), ("sound", "a"), ("lost", "a")]
        ]
        + [score("damaged", "c", "tone", None)] * 3,
    )
    assert index_by_key(
        run_plan("history_audit", store), ("run_id", "problem"), "n"
    ) == {
        ("damaged", "missing_results"): 2,
        ("damaged", "unscored_examples"): 1,
        ("damaged", "scores_without_result"): 1,
        ("damaged", "repeated_results"): 1,
        ("damaged", "repeated_scores"): 2,
        ("damaged", "other_date"): 1,
        ("lost", "no_run_row"): 1,
        ("lost", "scores_without_result"): 1,
    }


@pytest.fixture(scope="module")
def many_results(spark):
    """Return more rows than the sketches can store exactly, skewed so that one agent has a third of them."""
    return spark.range(120_000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 'busy', concat('agent', id % 40)) AS agent_name",
        "timestamp_seconds(1767225600 + id * 40) AS created_at",
        "CASE id % 101 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') "
        "ELSE exp(pmod(hash(id), 9000) / 1000) END AS latency_ms",
        "concat('case', id % 30011) AS example_id",
        "CASE id % 40 WHEN 1 THEN NULL WHEN 2 THEN '' ELSE concat('answer', id div 2) END AS response",
    )


def test_latency_percentiles_are_within_rank_error_tolerance(many_results):
    latencies_by_group = defaultdict(list)
    for row in collect_rows(
        many_results.filter("NOT isnan(latency_ms) AND latency_ms IS NOT NULL").orderBy(
            "latency_ms"
        )
    ):
        agent = row["agent_name"]
        month = row["created_at"].date().replace(day=1)
        for group in (
            ("agent_month", agent, month),
            ("agent", agent, None),
            ("all", None, None),
        ):
            latencies_by_group[group].append(row["latency_ms"])

    estimates = index_by_key(
        collect_rows(sketches.latency_percentiles(many_results)),
        ("level", "agent_name", "month"),
    )
    assert {group: row["n"] for group, row in estimates.items()} == {
        group: len(values) for group, values in latencies_by_group.items()
    }
    for group, values in latencies_by_group.items():
        for percentile in (50, 90, 99):
            estimate = estimates[group][f"p{percentile}_latency_ms"]
            ranks = range(
                bisect.bisect_left(values, estimate),
                bisect.bisect_right(values, estimate),
            )
            assert (
                min(abs(rank - percentile / 100 * (len(values) - 1)) for rank in ranks)
                <= 0.005 * len(values) + 1
            )


def test_answer_cardinality_is_within_tolerance_and_ignores_duplicates_and_order(
    many_results,
):
    examples = defaultdict(set)
    answers = defaultdict(set)
    for row in collect_rows(many_results):
        group = row["agent_name"], row["created_at"].date().replace(day=1)
        examples[group].add(row["example_id"])
        answers[group].add(row["response"])

    def estimate_cardinality(results_df):
        return index_by_key(
            collect_rows(sketches.approx_answer_cardinality(results_df)),
            ("agent_name", "month"),
            "distinct_examples",
            "distinct_answers",
        )

    estimates = estimate_cardinality(many_results)
    assert estimates == {
        group: pytest.approx(
            (len(examples[group]), len(answers[group] - {None})), rel=0.05
        )
        for group in examples
    }
    assert (
        estimate_cardinality(many_results.union(many_results).repartition(3))
        == estimate_cardinality(many_results.coalesce(1))
        == estimates
    )


def test_frequent_failure_reasons_reports_only_heavy_hitters(spark):
    scores_df = spark.range(200_000, numPartitions=5).selectExpr(
        "IF(id % 2 = 0, 'a', 'b') AS scorer_name",
        "IF(id % 13 = 0, 'pass', 'fail') AS pass_fail",
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 47 = 0 THEN '' WHEN id % 103 = 0 THEN 'rare' "
        "WHEN id > 190000 THEN 'recent' ELSE string(id) END AS rationale",
    )
    exact_counts = Counter(
        tuple(row)
        for row in scores_df.filter("pass_fail = 'fail'")
        .drop("pass_fail")
        .dropna()
        .collect()
    )
    estimates = index_by_key(
        collect_rows(sketches.frequent_failure_reasons(scores_df)),
        ("scorer_name", "rationale"),
    )

    assert estimates.keys() == {
        (scorer, reason) for scorer in "ab" for reason in ("", "recent")
    }
    for (scorer, reason), row in estimates.items():
        assert row["n_failures"] == sum(
            count for (name, _), count in exact_counts.items() if name == scorer
        )
        assert (
            abs(row["approx_count"] - exact_counts[scorer, reason])
            <= 0.001 * row["n_failures"]
        )
