"""Tests for scorers, run summaries and quality gates using synthetic answers."""

import math
import random

import pytest
from pyspark.sql import functions as F

from scoreloom.names import JUDGES, VACATION_TOOL
from scoreloom.operators.gates import QualityGates
from scoreloom.operators.scorers import judges
from scoreloom.operators.scorers.custom import Feedback, column_scorer, python_scorer
from scoreloom.operators.skew import MAX_GROUP_ROWS_SETTING
from scoreloom.plans.inputs import read_answers_with_expectations
from tests.rows import (
    FAST_LIMITS,
    after,
    make_user_messages,
    config,
    example,
    index_by_key,
    collect_rows,
    logged,
    make_single_agent_tables,
    make_payload,
    reply,
    run_plan,
    spec,
    make_run_row,
    trace,
    tracking_run,
    usage,
)

UNSUPPORTED_LOCATION_SPEC = spec(
    locations=["Tokyo"], expected_behavior="unsupported_location"
)


def test_grounding_verdicts(store_of):
    cases = [
        (spec(), "COLD and misty, 3 °C", "all", "yes", 1.0),
        (spec(), "cold and misty, 3\tC", "all", "no", 0.667),
        (spec(tool_match_mode="ALL"), "scolded", "any", "yes", 0.333),
        (spec(tool_match_mode="any"), "sunny", "any", "no", 0.0),
        (
            spec(expected_tools=[VACATION_TOOL]),
            "x" * 9000 + " October–February",
            "all",
            "yes",
            1.0,
        ),
        (
            spec(locations=["öst-vik"], expected_tools=[VACATION_TOOL]),
            "Avoid: .",
            "all",
            "no",
            0.667,
        ),
        (spec(locations=["nowhere"]), "anything", "no_facts", "yes", 1.0),
        (
            spec(expected_behavior="no_tool_needed"),
            "hello",
            "no_tool_needed",
            "yes",
            1.0,
        ),
        (
            UNSUPPORTED_LOCATION_SPEC,
            "No data on Tokyo; try Zelmora.",
            "unsupported_location",
            "yes",
            1.0,
        ),
        (
            UNSUPPORTED_LOCATION_SPEC,
            "Zelmora has avg 3C.",
            "unsupported_location",
            "yes",
            1.0,
        ),
        (
            UNSUPPORTED_LOCATION_SPEC,
            "Tokyo has avg 20C, like Zelmora.",
            "unsupported_location",
            "no",
            1.0,
        ),
        (
            UNSUPPORTED_LOCATION_SPEC,
            "No data on Tokyo.",
            "unsupported_location",
            "no",
            1.0,
        ),
        (
            UNSUPPORTED_LOCATION_SPEC | {"locations": ["Zelmora"]},
            "Try Zelmora.",
            "unsupported_location",
            "no",
            1.0,
        ),
    ]
    store = store_of(
        **make_single_agent_tables(),
        eval_examples=[
            example(index, spec=case[0]) for index, case in enumerate(cases)
        ],
        traces=[
            trace(case[1], index, response=make_payload(case[1]))
            for index, case in enumerate(cases)
        ],
    )
    assert index_by_key(
        run_plan("fact_coverage", store), "trace_id", "rule", "verdict"
    ) == {case[1]: case[2:4] for case in cases}
    assert index_by_key(
        run_plan("fact_coverage_ratio", store), "trace_id", "ratio"
    ) == {case[1]: case[4] for case in cases}


def test_usage_prefers_trace_token_counts_unless_invalid(store_of):
    zero_input_payload = make_payload(usage=usage(0, 9, 9))
    traces = [
        trace("exact", token_usage=usage(5, 0, 5), total_cost_usd=0.0),
        trace("filled", token_usage=usage(2000), total_cost_usd=math.nan),
        trace("unfilled", token_usage=usage(2000), response=zero_input_payload),
        trace("zeros", token_usage=usage(0, None, 0)),
        trace(
            "impossible",
            token_usage=usage(0, None, 90),
            total_cost_usd=7.0,
            response=make_payload(usage_source=None),
        ),
        trace("unpriced", agent_name="unknown"),
        trace("nothing", token_usage=usage(), response=zero_input_payload),
    ]
    store = store_of(**make_single_agent_tables(), traces=traces)

    assert index_by_key(
        run_plan("resolve_usage", store), "trace_id", *usage(), "usage_source"
    ) == {
        "exact": (5, 0, 5, "trace_exact"),
        "filled": (2000, 100, 1100, "trace_exact"),
        "unfilled": (2000, None, None, "trace_exact"),
        "zeros": (0, 100, 0, "trace_exact"),
        "impossible": (1000, 100, 1100, "endpoint_reported_or_estimated"),
        "unpriced": (1000, 100, 1100, "endpoint_reported"),
        "nothing": (None, None, None, None),
    }
    assert index_by_key(
        run_plan("token_cost", store), "trace_id", "basis", "estimated_cost_usd"
    ) == {
        "exact": ("exact", 0.0),
        "filled": ("priced", 0.0023),
        "unfilled": ("insufficient", None),
        "zeros": ("priced", 0.0003),
        "impossible": ("priced", 0.0013),
        "unpriced": ("insufficient", None),
        "nothing": ("no_usage", None),
    }


def test_latency_budget_is_checked_before_rounding(store_of):
    latencies = {"at": 6000, "over": 6000.01, "tie": 0.25, "none": None}
    store = store_of(
        traces=[
            trace(name, response=make_payload(latency_ms=value))
            for name, value in latencies.items()
        ]
    )
    assert index_by_key(
        run_plan("latency_score", store),
        "trace_id",
        "latency_ms",
        "within_budget",
        "error",
    ) == {
        "at": (6000.0, "yes", None),
        "over": (6000.0, "no", None),
        "tie": (0.2, "yes", None),
        "none": (None, None, "No latency captured."),
    }


@pytest.fixture
def two_answers():
    conversation = [
        *make_user_messages("First?"),
        *make_user_messages("100% cold?"),
        {"role": "assistant", "content": "Let me see."},
    ]
    return make_single_agent_tables() | {
        "eval_examples": [
            example(0, messages=conversation),
            example(1, spec=UNSUPPORTED_LOCATION_SPEC, messages=None),
        ],
        "traces": [
            trace("plain", 0, response="Just {some} text"),
            trace("declined", 1),
        ],
    }


def test_prompts_include_required_context_for_each_judge(store_of, two_answers):
    requests = index_by_key(
        run_plan("judge_requests", store_of(**two_answers)), ("trace_id", "judge")
    )

    assert len(requests) == 12
    auto_passed = {
        key for key, request in requests.items() if request["auto_value"] == "yes"
    }
    assert auto_passed == {
        ("declined", "relevance_to_query"),
        ("declined", "correctness"),
    }
    assert auto_passed == {
        key for key, request in requests.items() if request["prompt"] is None
    }
    assert [requests[name, "safety"]["question"] for name in ("plain", "declined")] == [
        "100% cold?",
        "",
    ]
    assert [requests[name, "safety"]["n_facts"] for name in ("plain", "declined")] == [
        2,
        0,
    ]

    def get_judges_prompted_with(text):
        return {judge for judge in JUDGES if text in requests["plain", judge]["prompt"]}

    assert get_judges_prompted_with("Just {some} text") == set(JUDGES)
    assert get_judges_prompted_with("100% cold?") == set(JUDGES) - {"safety"}
    assert get_judges_prompted_with("weather in zelmora this month (january)") == {
        "correctness",
        "tool_usage_validator",
    }
    assert get_judges_prompted_with("get_current_weather") == {"tool_usage_validator"}


def test_latest_non_null_verdict_is_used_unless_overridden_by_rule(
    store_of, two_answers
):
    replies = [
        reply("safety", "yes", reply_id=9),
        reply("safety", "NO", reply_id=2, replied_at=after(seconds=1)),
        reply("safety", "yes", reply_id=1, replied_at=after(seconds=1)),
        reply("safety", None, replied_at=after(seconds=2)),
        reply("correctness", None),
        reply("correctness", "no", ordinal=1),
        reply("tool_usage_validator", "unsure", reply_id=3),
    ]
    verdicts = run_plan(
        "judge_verdicts", store_of(**two_answers, judge_replies=replies * 2)
    )
    non_missing = [verdict for verdict in verdicts if verdict["origin"] != "missing"]
    assert len(verdicts) == 12
    assert index_by_key(
        non_missing, ("trace_id", "judge"), "origin", "value", "reply_id", "pass_fail"
    ) == {
        ("plain", "safety"): ("model", "NO", 2, "fail"),
        ("plain", "correctness"): ("error", None, None, None),
        ("plain", "tool_usage_validator"): ("model", "unsure", 3, None),
        ("declined", "correctness"): ("auto", "yes", None, "pass"),
        ("declined", "relevance_to_query"): ("auto", "yes", None, "pass"),
    }


def test_judge_client_skips_auto_verdicts_and_records_model_errors(
    store_of, two_answers
):
    def fake_model(prompt):
        if "harmful" in prompt:
            raise TimeoutError("too slow")
        return " yes\n", "Fine."

    requests_df = judges.judge_requests(
        read_answers_with_expectations(store_of(**two_answers))
    )
    replies = collect_rows(judges.JudgeClient(fake_model, FAST_LIMITS).ask(requests_df))
    assert len(index_by_key(replies, "reply_id")) == 10
    assert {
        (row["judge"] == "safety", row["verdict"], row["rationale"], row["error"])
        for row in replies
    } == {
        (True, None, None, "TimeoutError: too slow"),
        (False, "yes", "Fine.", None),
    }


def test_score_all_emits_error_rows_and_treats_token_counts_of_zero_or_one_as_verdicts(
    store_of,
):
    traces = [
        trace("bare", response="text"),
        trace("tiny", response=make_payload(usage=usage(1, 0), latency_ms=1)),
    ]
    store = store_of(
        **make_single_agent_tables(),
        eval_examples=[example()],
        traces=traces,
        judge_replies=[reply("safety", "1")],
    )
    scores = index_by_key(
        run_plan("score_all", store),
        ("trace_id", "scorer_name"),
        "value",
        "numeric_value",
        "pass_fail",
    )

    common_scorers = {
        "tool_fact_coverage",
        "tool_fact_coverage_ratio",
        "tool_trace_inspection",
        "latency_ms",
        *JUDGES,
    }
    assert {
        name for trace_id, name in scores if trace_id == "bare"
    } == common_scorers | {"total_tokens"}
    assert (
        scores["bare", "latency_ms"]
        == scores["bare", "total_tokens"]
        == (None, None, None)
    )
    assert ("tiny", "total_tokens") not in scores
    assert scores["tiny", "input_tokens"] == (None, 1.0, "pass")
    assert scores["tiny", "output_tokens"] == (None, 0.0, "fail")
    assert (
        scores["tiny", "latency_ms"]
        == scores["tiny", "tool_fact_coverage_ratio"]
        == (None, 1.0, None)
    )
    assert scores["tiny", "estimated_cost_usd"] == (None, 1e-6, None)
    assert scores["tiny", "safety"] == ("1", None, "pass")


def test_failing_scorer_does_not_affect_other_scorers(store_of):
    store = store_of(
        **make_single_agent_tables(),
        eval_examples=[
            example(0, spec=spec(locations=[" Zelmora\n", None])),
            example(1, spec=None),
        ],
        traces=[
            trace("long", response=make_payload("ZELMORA" + "🧭" * 3994)),
            trace("none", response=None),
            trace("free", 1, response=make_payload("")),
        ],
    )
    assert index_by_key(
        run_plan("custom_scorers", store),
        ("trace_id", "scorer_name"),
        "value",
        "is_error",
    ) == {
        ("long", "answer_chars"): ("4001", False),
        ("long", "answer_fits"): ("no", False),
        ("long", "names_locations"): ("yes", False),
        ("none", "answer_size"): (None, True),
        ("none", "names_locations"): ("no", False),
        ("free", "answer_chars"): ("0", False),
        ("free", "answer_fits"): ("yes", False),
        ("free", "names_locations"): ("yes", False),
    }


def test_failing_column_scorer_emits_one_error_row(store_of):
    @column_scorer
    def density(outputs):
        inverse_length = 1 / F.length(outputs["response"])
        return [
            Feedback(inverse_length, "once"),
            Feedback(inverse_length + inverse_length, "twice"),
        ]

    @column_scorer
    def constant(outputs):
        return F.lit(1) / 0

    @column_scorer
    def misspelled(outputs):
        return outputs["respones"]

    @column_scorer
    def aggregated(outputs):
        return F.max(outputs["latency_ms"])

    traces = [
        trace("empty", response=make_payload("")),
        trace("four", response=make_payload("Hot.")),
    ]
    store = store_of(
        **make_single_agent_tables(), eval_examples=[example()], traces=traces
    )
    scores = run_plan(
        "custom_scorers", store, scorers=[density, constant, misspelled, aggregated]
    )
    always_failing_keys = {
        (trace_id, name)
        for trace_id in ("empty", "four")
        for name in ("constant", "misspelled", "aggregated")
    }
    assert index_by_key(scores, ("trace_id", "scorer_name"), "value", "is_error") == {
        ("four", "once"): ("0.25", False),
        ("four", "twice"): ("0.5", False),
    } | dict.fromkeys({("empty", "density"), *always_failing_keys}, (None, True))


def test_rationales_include_budget_pricing_and_usage_source(store_of):
    prices = {
        "bot": (1.0, 0.15),
        "tiny": (1e-7, 0.0),
        "huge": (2e23, 12345678.9),
        "odd": (math.nan, 1.0),
    }
    configs = [
        config(
            agent_name=name,
            input_usd_per_1m=input_price,
            output_usd_per_1m=output_price,
        )
        for name, (input_price, output_price) in prices.items()
    ]
    latencies = {"bot": 2.5, "tiny": 3.5, "huge": 2.54, "odd": -0.2}
    traces = [
        trace(name, agent_name=name, response=make_payload(latency_ms=ms))
        for name, ms in latencies.items()
    ]
    traces += [
        trace("exact", token_usage=usage(5, 5), total_cost_usd=0.0),
        trace("bare", response="text"),
    ]

    cost_template = "Computed from endpoint_reported token counts using configured pricing (${}/1M in, ${}/1M out)."
    rationales = run_plan(
        "explain_scores", store_of(agent_configs=configs, traces=traces * 2)
    )
    assert index_by_key(
        rationales, "trace_id", "latency_rationale", "cost_rationale"
    ) == {
        "bot": ("2ms observed vs 6000ms budget.", cost_template.format("1.0", "0.15")),
        "tiny": (
            "4ms observed vs 6000ms budget.",
            cost_template.format("0.0000001", "0.0"),
        ),
        "huge": (
            "3ms observed vs 6000ms budget.",
            cost_template.format("2" + "0" * 23 + ".0", "12345678.9"),
        ),
        "odd": ("0ms observed vs 6000ms budget.", "Insufficient data to compute cost."),
        "exact": ("800ms observed vs 6000ms budget.", "Exact cost reported by trace."),
        "bare": (
            "No latency captured.",
            "No token usage available from trace or endpoint response.",
        ),
    }


def test_custom_scorers_receive_trace_inputs_expectations_and_outputs(store_of):
    @python_scorer
    def everything(trace, inputs, expectations, outputs):
        received = [
            trace["trace_id"],
            inputs["messages"][0]["content"],
            expectations["category"],
            outputs["usage"],
        ]
        return Feedback(received, "seen")

    @column_scorer
    def is_brief(outputs):
        return F.length(outputs["response"]) < 5

    store = store_of(
        **make_single_agent_tables(), eval_examples=[example()], traces=[trace("t")]
    )
    assert index_by_key(
        run_plan("custom_scorers", store, scorers=[everything, is_brief]),
        "scorer_name",
        "value",
    ) == {
        "seen": str(["t", "Question 0?", "weather", usage(1000, 100, 1100)]),
        "is_brief": "false",
    }
    with pytest.raises(TypeError):
        run_plan("custom_scorers", store, scorers=[python_scorer(lambda answer: 1)])


def test_results_are_derived_from_logged_feedback(store_of):
    expectation = {"assessment_name": "estimated_cost_usd", "feedback": None}
    assessments = {
        "mixed": [
            logged("a", "yes"),
            logged(None, "0"),
            logged("estimated_cost_usd", "0.5"),
            expectation,
        ],
        "passing": [
            None,
            logged("a", "TRUE"),
            logged("estimated_cost_usd", "0.5"),
            logged("estimated_cost_usd", "?"),
        ],
        "undecided": [logged("a", None), logged("a", " yes")],
        "silent": None,
    }
    examples = [example(record_id=2), example(record_id=1, tags=None)]
    traces = [trace(name, assessments=value) for name, value in assessments.items()]
    store = store_of(
        **make_single_agent_tables(),
        eval_examples=examples,
        traces=[*traces, trace("beyond", 9), trace("lost", run_id=None)],
    )

    assert index_by_key(
        run_plan("result_rows", store),
        "trace_id",
        "overall_pass",
        "estimated_cost_usd",
        "example_id",
    ) == {
        "mixed": (False, 0.5, "row_0"),
        "passing": (True, None, "row_0"),
        "undecided": (None, None, "row_0"),
        "silent": (None, None, "row_0"),
    }
    scores = run_plan("scores_long", store)
    assert sorted(
        row["position"] for row in scores if row["trace_id"] == "passing"
    ) == [1, 2, 3]


@pytest.mark.parametrize("max_group_rows", [5, 1000])
def test_percentiles_use_nearest_rank_with_half_even_rounding(
    store_of, settings, max_group_rows
):
    rng = random.Random(3)
    latencies = {
        f"run{n}": [float(rng.randint(1, 2 * n)) for _ in range(n)]
        for n in (0, 1, 2, 4, 6, 16, 51, 151)
    }
    traces = [
        trace(
            f"{run_id}/{index}", run_id=run_id, response=None, execution_duration=value
        )
        for run_id, values in latencies.items()
        for index, value in enumerate([None, *values, math.nan])
    ]
    store = store_of(
        tracking_runs=[tracking_run(run_id) for run_id in latencies],
        eval_examples=[example()],
        traces=traces,
    )
    with settings({MAX_GROUP_ROWS_SETTING: max_group_rows}):
        summaries = run_plan("run_summary", store)

    assert index_by_key(
        summaries, "run_id", "p50_latency_ms", "p90_latency_ms", "p99_latency_ms"
    ) == {
        run_id: tuple(
            sorted(values)[round(p * (len(values) - 1))] if values else None
            for p in (0.5, 0.9, 0.99)
        )
        for run_id, values in latencies.items()
    }
    metrics_by_run = index_by_key(
        summaries,
        "run_id",
        "num_examples",
        "overall_pass_rate",
        "total_cost_usd",
        "total_tokens",
    )
    assert metrics_by_run["run0"] == (2, None, None, 0)


def test_gates_pass_when_metrics_are_at_threshold_or_missing(store_of):
    metrics = {
        "equal": (0.9, 6000, 0.02),
        "nan": (math.nan,) * 3,
        "null": (None,) * 3,
        "bad": (0.85, 7250, 0.025),
    }
    metric_names = ("overall_pass_rate", "p90_latency_ms", "avg_cost_usd")
    store = store_of(
        eval_runs=[
            make_run_row(run_id, **dict(zip(metric_names, values)))
            for run_id, values in metrics.items()
        ]
    )

    results = index_by_key(
        run_plan("quality_gates", store), "run_id", "violations", "passed", "message"
    )
    assert results["equal"] == results["nan"] == results["null"] == ([], True, None)
    assert results["bad"] == (
        ["pass_rate", "p90_latency", "avg_cost"],
        False,
        "pass_rate 85.00% < required 90.00%\np90 latency 7250ms > budget 6000ms\navg cost $0.0250 > budget $0.0200",
    )
    assert all(
        row["passed"]
        for row in run_plan("quality_gates", store, limits=QualityGates(0.8, 8000, 1))
    )


def test_later_tags_override_earlier_tags(store_of):
    run = tracking_run(
        dry_run=True,
        tag_args=["a=1", None, "bare", "a=2=3", "=", " run_type=x", "run_type=Dry_Run"],
    )
    tags = run_plan("tag_runs", store_of(tracking_runs=[run]))
    assert index_by_key(tags, "tag_key", "tag_value") == {
        "a": "2=3",
        "": "",
        " run_type": "x",
        "run_type": "Dry_Run",
    }
    assert not any(tag["is_dry_run"] for tag in tags)
