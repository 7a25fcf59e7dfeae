"""Test reports against hand-computed results, covering thresholds, ties and nulls. All rows are synthetic."""

import math
from datetime import date

from pytest import approx

from scoreloom.names import VACATION_TOOL, WEATHER_TOOL
from tests.rows import (
    BOTH_TOOLS,
    START,
    after,
    call,
    config,
    example,
    index_by_key,
    logged,
    make_single_agent_tables,
    make_payload,
    result,
    run_plan,
    score,
    spec,
    make_run_row,
    trace,
    tracking_run,
)


def collect_sorted_rows(plan_name: str, store) -> list[tuple]:
    """Run a plan and return its rows as tuples, sorted by the string form of their values."""
    return sorted(
        (tuple(row.values()) for row in run_plan(plan_name, store)),
        key=lambda row: list(map(str, row)),
    )


def make_tool_spans(*names: str | None) -> list[dict]:
    return [{"name": name, "span_type": "TOOL"} for name in names]


def registered(owner: str) -> dict:
    return {
        "agent_name": "bot",
        "endpoint_name": "bot",
        "owner": owner,
        "registered_at": START,
        "updated_at": START,
    }


def test_tool_inspection_counts_all_tool_spans_and_deduplicates_names(store_of):
    spans = [
        *make_tool_spans("b", "Z", "b", None),
        {"name": "lower", "span_type": "tool"},
        None,
    ]
    with_tools, without_tools = collect_sorted_rows(
        "tool_trace_inspection",
        store_of(traces=[trace("busy", spans=spans), trace("idle")] * 2),
    )
    assert with_tools == (
        "busy",
        4,
        ["Z", "b"],
        "yes",
        "Tools observed in trace: Z, b.",
    )
    assert without_tools[:4] == ("idle", 0, [], "yes")


def test_secret_exposure_counts_every_matching_pattern_at_any_offset(store_of):
    # Dummy value that matches an API key pattern; not a real secret.
    fake_key = "sk-" + "a" * 20
    traces = [
        trace("both", response=make_payload(f"token={fake_key} {fake_key}")),
        trace(
            "far",
            response=make_payload("x " * 3000 + fake_key),
            request_time=after(days=1),
        ),
        trace("short", response=make_payload(fake_key[:-1])),
        trace("foreign", response=fake_key, agent_name="other"),
    ]
    assert collect_sorted_rows(
        "secret_exposure",
        store_of(traces=traces * 2, agent_registry=[registered("north")]),
    ) == [
        ("bot", 3, "north", 2, 3, START, after(days=1)),
        ("bot", 6, "north", 1, 1, START, START),
        ("other", 3, None, 1, 1, START, START),
    ]


def test_histogram_groups_null_categories_together(store_of):
    tags = [
        {"category": "a"},
        {"category": "a"},
        {"category": "A"},
        {"category": None},
        None,
    ]
    store = store_of(
        eval_examples=[
            *(example(tags=example_tags) for example_tags in tags),
            example(set_id=2),
        ]
    )
    assert collect_sorted_rows("category_histogram", store) == [
        (1, "A", 1, 0.2),
        (1, None, 2, 0.4),
        (1, "a", 2, 0.4),
        (2, "weather", 1, 1.0),
    ]


def test_tool_coverage_counts_only_examples_that_expect_an_answer(store_of):
    examples = [
        example(spec=spec(locations=["\tZELMORA ", None])),
        example(
            spec=spec(
                locations=["port avel"],
                expected_tools=BOTH_TOOLS,
                expected_behavior="no_tool_needed",
            )
        ),
        example(set_id=2, agent_name="unconfigured"),
    ]
    configs = [
        config(supported_locations=["old"]),
        config(supported_locations=["Zelmora", "port avel", "zelmora", None]),
    ]
    assert collect_sorted_rows(
        "tool_coverage_gaps", store_of(eval_examples=examples, agent_configs=configs)
    ) == [
        (1, "bot", "port avel", WEATHER_TOOL, False),
        (1, "bot", "port avel", VACATION_TOOL, False),
        (1, "bot", "zelmora", VACATION_TOOL, True),
    ]


def test_scorer_means_aggregate_errors_numeric_values_and_verdicts_separately(store_of):
    feedback = [logged("tone", value) for value in ("yes", "0", "2.5", None, "maybe")]
    feedback += [logged("Tone", "?"), logged(None, "no")]
    store = store_of(
        **make_single_agent_tables(),
        eval_examples=[example()],
        traces=[trace("t", assessments=feedback)] * 2,
    )
    assert collect_sorted_rows("scorer_means", store) == [
        ("run", "Tone", 1, 0, None, None),
        ("run", "tone", 5, 1, 1.25, 0.5),
    ]


def test_trends_sort_by_start_time_then_run_id_and_preserve_stored_metrics(store_of):
    runs = [
        make_run_row("b", total_tokens=7, status="FAILED"),
        make_run_row("a", p90_latency_ms=5.0),
        make_run_row("ab", agent_name="Bot"),
        make_run_row("z", started_at=after(seconds=-1)),
    ]
    store = store_of(eval_runs=runs)
    columns = ("position", "total_tokens", "p90_latency_ms")
    expected_overall = {
        "z": (1, None, None),
        "a": (2, None, 5.0),
        "ab": (3, None, None),
        "b": (4, 7, None),
    }
    assert (
        index_by_key(run_plan("run_trend", store), "run_id", *columns)
        == expected_overall
    )
    expected_by_agent = expected_overall | {"ab": (1, None, None), "b": (3, 7, None)}
    assert (
        index_by_key(run_plan("agent_latency_cost_trend", store), "run_id", *columns)
        == expected_by_agent
    )


def test_scorer_pass_rate_includes_duplicates_and_excludes_null_verdicts(store_of):
    values = [
        ("pass", 1.0),
        ("pass", 1.0),
        ("fail", 4.0),
        ("fail", math.nan),
        (None, 99.0),
    ]
    scores = [
        score("run", "x", "tone", verdict, numeric_value=value, run_date=None)
        for verdict, value in values
    ]
    scores += [score("run", "x", "silent", None), score("orphan", "x", "tone", "pass")]
    store = store_of(
        eval_runs=[make_run_row("run", agent_name="owner")], eval_scores_long=scores
    )
    assert collect_sorted_rows("scorer_pass_rate_trend", store) == [
        ("run", "tone", "owner", START, 4, 2, 0.5, 2.0)
    ]


def test_drift_requires_drop_over_five_points_from_four_calendar_week_baseline(
    store_of,
):
    ratios = [
        (0, 1.0),
        (0, 1.0),
        (1, 1.0),
        (2, 0.95),
        (2, math.nan),
        (30, 0.899),
        (65, 0.1),
    ]
    scores = [
        score(
            "run",
            "x",
            "tool_fact_coverage_ratio",
            None,
            numeric_value=ratio,
            created_at=after(days=day),
        )
        for day, ratio in ratios
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            "coverage_drift", store_of(eval_scores_long=scores)
        )
    ] == [
        (date(2026, 1, 5), 3, 1.0, None, False),
        (date(2026, 1, 12), 1, 0.95, 1.0, False),
        (date(2026, 2, 9), 1, 0.899, 0.95, True),
        (date(2026, 3, 16), 1, 0.1, None, False),
    ]


def test_spend_repricing_requires_both_token_counts_and_prices(store_of):
    results = [
        result(
            "run",
            "full",
            input_tokens=1_000_000,
            output_tokens=500_000,
            estimated_cost_usd=0.25,
        ),
        result("run", "half", input_tokens=7, estimated_cost_usd=math.nan),
        result(
            "run",
            "foreign",
            agent_name="other",
            input_tokens=1,
            output_tokens=1,
            token_usage_source="exact",
        ),
    ]
    store = store_of(
        eval_results=results * 2,
        agent_configs=[config(input_usd_per_1m=9.0), config()],
        agent_registry=[registered("north")],
    )
    assert collect_sorted_rows("spend_report", store) == [
        ("bot", date(2026, 1, 1), None, "north", 2, 1_000_007, 500_000, 0.25, 2.5),
        ("other", date(2026, 1, 1), "exact", None, 1, 1, 1, None, None),
    ]


def test_breakdown_uses_latest_run_per_agent_and_counts_null_verdicts_as_not_passed(
    store_of,
):
    runs = [
        make_run_row("a"),
        make_run_row("b", status="FAILED"),
        make_run_row("c", started_at=after(days=-1)),
        make_run_row("d", agent_name="idle"),
    ]
    verdicts = [
        ("z", False, 1.0),
        ("z", False, math.nan),
        ("Z", False, 3.0),
        ("y", None, None),
        ("x", True, None),
    ]
    results = [
        result(run_id, example_id, verdict, latency_ms=ms)
        for run_id in "abc"
        for example_id, verdict, ms in verdicts
    ]
    store = store_of(eval_runs=runs, eval_results=results)
    assert collect_sorted_rows("category_breakdown_per_agent", store) == [
        ("bot", None, "b", 5, 0.2, 2.0, None, ["Z", "z"])
    ]


def test_release_regression_requires_drop_over_two_standard_errors(store_of):
    counts_by_sha = {
        "a": (2, None),
        "b": (2, 0),
        "c": (None, 2),
        "d": (3, 0),
        "e": (0, 2),
        "empty": (0, 0),
    }
    runs = [
        make_run_row(sha, git_sha=sha, num_passed=passed, num_failed=failed)
        for sha, (passed, failed) in counts_by_sha.items()
    ]
    ignored_run_fields = {"git_sha": "a", "num_failed": 9}
    runs += [
        make_run_row("dry", notes="run_type=dry_run", **ignored_run_fields),
        make_run_row("stuck", status="RUNNING", **ignored_run_fields),
    ]
    releases = run_plan("release_comparison", store_of(eval_runs=runs))
    assert index_by_key(
        releases, "git_sha", "previous_sha", "z_score", "regressed"
    ) == {
        "a": (None, None, False),
        "b": ("a", None, False),
        "c": ("b", -2.0, False),
        "d": ("c", approx(math.sqrt(5)), False),
        "e": ("d", approx(-math.sqrt(5)), True),
    }


def test_regressions_and_flips_skip_null_verdicts_and_give_failures_precedence(
    store_of,
):
    sha_by_run = {
        "1": "old",
        "2": "old",
        "3": "old",
        "4": "old",
        "5": "new",
        "6": "new",
        "7": None,
    }
    verdicts = [
        ("1", True),
        ("2", None),
        ("3", True),
        ("3", False),
        ("4", True),
        ("5", False),
        ("6", True),
        ("7", False),
    ]
    store = store_of(
        eval_runs=[
            make_run_row(run_id, git_sha=sha) for run_id, sha in sha_by_run.items()
        ],
        eval_results=[
            *(result(run_id, "x", verdict) for run_id, verdict in verdicts),
            result("0", "x", False),
            result("1", "y", False),
        ],
        eval_scores_long=[
            score("3", "x", scorer, verdict)
            for scorer, verdict in [("b", "fail"), ("a", "fail"), ("c", "pass")] * 2
        ],
    )
    regressions = run_plan("example_regressions", store)
    assert index_by_key(
        regressions, "run_id", "previous_run_id", "code_changed", "failed_scorers"
    ) == {
        "3": ("1", False, ["a", "b"]),
        "5": ("4", True, []),
        "7": ("6", None, []),
    }
    assert collect_sorted_rows("flaky_examples", store) == [
        ("bot", "new", "x", 2, 1, 1, 1.0),
        ("bot", "old", "x", 3, 1, 2, 1.0),
    ]


def test_scorecard_reports_worst_score_per_scorer(store_of):
    scores = [
        score("run", "x", *row)
        for row in [
            ("safety", "pass"),
            ("safety", "fail"),
            ("correctness", "pass"),
            ("Safety", "pass"),
        ]
    ]
    scores += [
        score("run", "x", scorer, None, value=None)
        for scorer in ("tone", "correctness", "tone")
    ]
    scores += [
        score("run", "x", "tool_fact_coverage_ratio", None, numeric_value=ratio)
        for ratio in (0.75, None, 0.5)
    ]
    (scorecard,) = run_plan("example_scorecard", store_of(eval_scores_long=scores))
    columns = (
        "safety",
        "correctness",
        "relevance_to_query",
        "coverage_ratio",
        "errored_scorers",
    )
    assert [scorecard[name] for name in columns] == [
        False,
        True,
        None,
        0.5,
        ["correctness", "tone"],
    ]


def test_failure_causes_and_scorer_agreement_count_distinct_examples(store_of):
    verdict_pairs = (
        [("pass", "pass")] * 3
        + [("pass", "fail")] * 2
        + [("fail", "pass"), ("fail", "fail"), ("fail", None)]
    )
    scores = [
        score("run", str(index), scorer, verdict)
        for index, pair in enumerate(verdict_pairs)
        for scorer, verdict in zip("Za", pair)
    ]
    store = store_of(
        eval_scores_long=[
            *scores,
            *scores,
            score("run", "6", "Z", "pass"),
            score("run", "0", "b", "pass"),
        ]
    )
    assert collect_sorted_rows("failure_causes", store) == [
        ("bot", "Z", 3, 2, 0.6),
        ("bot", "a", 3, 2, 0.6),
    ]
    assert collect_sorted_rows("scorer_agreement", store) == [
        ("Z", "a", 3, 2, 1, 1, approx(4 / 7), approx(2 / 23)),
        ("Z", "b", 1, 0, 0, 0, 1.0, None),
        ("a", "b", 1, 0, 0, 0, 1.0, None),
    ]


def test_missed_facts_rank_by_miss_count_then_lexicographically(store_of):
    answers = ["Cold.", "Cold and grey.", "Cold and misty at 3 °C."]
    store = store_of(
        **make_single_agent_tables(),
        eval_examples=[example(spec=spec(locations=["zelmora", "zelmora"]))],
        traces=[trace(answer, response=make_payload(answer)) for answer in answers] * 2,
    )
    assert collect_sorted_rows("missed_facts", store) == [
        ("bot", "3c", 1, 3, 2, approx(2 / 3)),
        ("bot", "misty", 2, 3, 2, approx(2 / 3)),
    ]


def test_tool_selection_applies_match_mode_to_instrumented_traces_only(store_of):
    specs = [
        spec(expected_tools=BOTH_TOOLS),
        spec(expected_tools=BOTH_TOOLS, tool_match_mode="ALL"),
        spec(expected_tools=[None]),
    ]
    tool_calls = [
        (0, BOTH_TOOLS),
        (0, [WEATHER_TOOL] * 2),
        (1, [WEATHER_TOOL]),
        (1, ["search"]),
        (2, ["search"]),
        (2, [None]),
        (0, []),
    ]
    store = store_of(
        **make_single_agent_tables(),
        eval_examples=[
            example(ordinal, spec=example_spec)
            for ordinal, example_spec in enumerate(specs)
        ],
        traces=[
            trace(str(n), ordinal, spans=make_tool_spans(*tools))
            for n, (ordinal, tools) in enumerate(tool_calls)
        ]
        * 2,
    )
    assert collect_sorted_rows("tool_selection_accuracy", store) == [
        ("bot", "weather", 6, 4, 2, approx(4 / 6))
    ]


def test_throttling_impact_separates_retried_requests(store_of):
    calls = [
        call(0, latency_ms=6000.0),
        call(1, latency_ms=math.nan),
        call(2, status=500, latency_ms=9000.0),
        call(run_id="gone"),
    ]
    calls += [
        call(3, 0, 429),
        call(3, 1, 503),
        call(3, 2, latency_ms=6001.0),
        call(4, 6, 429),
    ]
    assert collect_sorted_rows(
        "throttling_impact",
        store_of(tracking_runs=[tracking_run()], endpoint_calls=calls * 2),
    ) == [
        ("bot", "local", False, 3, 1, 0, 6000.0, 0),
        ("bot", "local", True, 2, 1, 1, 6001.0, 3),
    ]


def test_outage_threshold_is_fifty_percent_error_rate(store_of):
    def make_scores(run_id, scorer, n_errors, n_valid):
        return [
            score(run_id, "x", scorer, None, value=value)
            for value in [None] * n_errors + ["yes"] * n_valid
        ]

    scores = make_scores("all", "safety", 1, 1) + make_scores("all", "tone", 2, 2)
    scores += make_scores("fine", "safety", 2, 3) + make_scores("code", "tone", 1, 0)
    scores += (
        make_scores("judges", "correctness", 2, 0)
        + make_scores("judges", "tone", 1, 2)
        + make_scores("only", "safety", 1, 0)
    )
    store = store_of(
        eval_scores_long=scores, eval_runs=[make_run_row("all", overall_pass_rate=1.0)]
    )
    assert collect_sorted_rows("scorer_outages", store) == [
        ("all", "bot", 2, 1, 4, 2, "endpoint", 1.0),
        ("judges", None, 2, 2, 3, 1, "judges", None),
        ("only", None, 1, 1, 0, 0, "judges", None),
    ]


def test_sync_status_counts_each_run_once_by_best_match(store_of):
    run_statuses = [
        ("done", "FAILED"),
        ("done", "SUCCESS"),
        ("stuck", None),
        ("stuck", "RUNNING"),
        ("gone", "SUCCESS"),
        (None, "SUCCESS"),
    ]
    history_runs = [
        make_run_row(
            str(n),
            tracking_run_id=run_id,
            status=status,
            agent_name="old",
            started_at=after(days=n),
        )
        for n, (run_id, status) in enumerate(run_statuses)
    ]
    store = store_of(
        tracking_runs=[tracking_run(run_id) for run_id in ("done", "stuck", "new")],
        eval_runs=history_runs,
    )
    assert collect_sorted_rows("sync_status", store) == [
        *(
            ("bot", state, 1, START, START)
            for state in ("not_synced", "stuck", "synced")
        ),
        ("old", "history_only", 2, after(days=4), after(days=5)),
    ]


def test_cleanup_preview_matches_traces_by_agent_or_run(store_of):
    store = store_of(
        tracking_runs=[
            tracking_run("dry", tag_args=["run_type=dry_run"]),
            tracking_run("real", dry_run=True, tag_args=["run_type=x"]),
        ],
        traces=[
            trace("1", run_id="dry", agent_name="other"),
            trace("2", run_id="real"),
            trace("3", run_id=None),
        ]
        * 2,
        eval_runs=[
            make_run_row("dry", notes="run_type=dry_run"),
            make_run_row("real", notes="run_type=DRY_RUN"),
        ],
        eval_results=[
            result(run_id, "x", agent_name="third")
            for run_id in ("dry", "dry", "real", "orphan")
        ],
        eval_scores_long=[score("real", "x", "tone", None)],
    )
    assert collect_sorted_rows("cleanup_preview", store) == [
        ("bot", "all", 2, 2, 2, 3, 1),
        ("bot", "dry_runs", 1, 1, 1, 2, 0),
        ("other", "all", 0, 1, 0, 0, 0),
        ("other", "dry_runs", 0, 0, 0, 0, 0),
    ]
