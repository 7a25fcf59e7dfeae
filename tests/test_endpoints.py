"""Tests for the endpoint and judge clients, using fake transports and models. No network connection is opened."""

import hashlib
import io
import json
import threading
import urllib.error
import urllib.request
from collections import Counter
from concurrent import futures
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from scoreloom.operators.calls import call_outcomes
from scoreloom.operators.pacing import Clock, Limits
from scoreloom.operators.scorers.judges import JudgeClient, judge_requests
from scoreloom.plans.inputs import read_answers_with_expectations
from scoreloom.sources.endpoints import EndpointClient, HttpTransport
from tests.rows import (
    FAST_LIMITS,
    make_user_messages,
    config,
    example,
    index_by_key,
    collect_rows,
    make_single_agent_tables,
    run_plan,
    trace,
)


def call_endpoints(client, store):
    return client.call(
        store.read("eval_examples").withColumn("run_id", F.lit("run")),
        store.read("agent_configs"),
    )


def test_throttled_calls_are_retried_up_to_six_times_and_failures_are_logged(store_of):
    statuses_by_scenario = {
        "fine": [200],
        "slow": [429, 503, 200],
        "never": [429] * 9,
        "denied": [401],
        "down": [],
    }

    def transport(url, payload):
        return statuses_by_scenario[json.loads(payload)["messages"][0]["content"]].pop(
            0
        ), json.dumps({"predictions": [url]})

    examples = [
        example(index, messages=make_user_messages(scenario))
        for index, scenario in enumerate(statuses_by_scenario)
    ]
    store = store_of(
        eval_examples=[*examples, example(5, agent_name="unknown")],
        agent_configs=[config(endpoint_url="")],
    )
    calls_df = call_endpoints(
        EndpointClient(
            transport, FAST_LIMITS, "https://agents.invalid/{endpoint_name}"
        ),
        store,
    )

    assert index_by_key(
        collect_rows(call_outcomes(calls_df)), "ordinal", "outcome", "n_retries"
    ) == {
        0: ("ok", 0),
        1: ("ok", 2),
        2: ("exhausted", 6),
        3: ("failed", 0),
        4: ("failed", 0),
        5: ("failed", 0),
    }
    assert (
        "https://agents.invalid/bot-serving"
        in calls_df.filter("ordinal = 0").first().body
    )


class FakeClock(Clock):
    """Simulated clock: calls take no time, and waiting advances the time without sleeping."""

    time = 0.0

    def now(self):
        return self.time

    def wait(self, running, seconds):
        self.time += 0 if running else seconds + 1e-9
        return futures.wait(running).done


def test_endpoints_are_rate_limited_independently():
    clock = FakeClock()
    requests = [
        {"endpoint": name}
        for name in ["busy"] * 200
        + [f"quiet {n % 30}" for n in range(900)]
        + [None] * 999
    ]
    calls = list(
        Limits(2).send_all(
            iter(requests), lambda row: row | {"at": clock.now(), "retry": False}, clock
        )
    )

    assert len(calls) == len(requests) and clock.now() == pytest.approx(199 / 2)
    for endpoint in ("busy", "quiet 0", "quiet 29"):
        send_times = sorted(
            call["at"] for call in calls if call["endpoint"] == endpoint
        )
        assert min(later - earlier for earlier, later in pairwise(send_times)) >= 0.5


def test_retries_use_capped_exponential_backoff():
    clock = FakeClock()
    calls = list(
        Limits().send_all(
            iter([{"endpoint": "a"}]),
            lambda row: row | {"at": clock.now(), "retry": True},
            clock,
        )
    )
    assert [int(later["at"] - earlier["at"]) for earlier, later in pairwise(calls)] == [
        1,
        2,
        4,
        8,
        16,
        30,
    ]
    assert [call["retry"] for call in calls] == [True] * 6 + [False]


def test_task_sends_requests_concurrently():
    barrier = threading.Barrier(4, timeout=10)

    def send(request):
        barrier.wait()
        return request | {"retry": False}

    assert (
        len(
            list(
                Limits(1000, calls_in_flight=4).send_all(
                    iter([{"endpoint": "a"}] * 8), send
                )
            )
        )
        == 8
    )


def test_task_count_is_capped_at_parallelism_and_partitions_are_balanced(spark):
    cores = spark.sparkContext.defaultParallelism
    limits = Limits(100, tasks_per_endpoint=8 * cores).fitted_to(spark)
    assert limits == Limits(100, tasks_per_endpoint=cores)
    requests_df = spark.range(1000 * cores).withColumn("endpoint", F.lit("model"))
    for one_endpoint in (False, True):
        partition_ids_df = limits.spread(
            requests_df, "id", one_endpoint=one_endpoint
        ).select(F.spark_partition_id().alias("task"))
        partition_sizes = Counter(row["task"] for row in collect_rows(partition_ids_df))
        assert len(partition_sizes) == cores and max(partition_sizes.values()) < 1200


def test_high_rate_limit_is_reached_and_enforced_when_waits_overshoot():
    class OversleepingClock(FakeClock):
        def wait(self, running, seconds):
            return super().wait(running, (seconds or 0) + 0.001)

    clock = OversleepingClock()
    requests = iter([{"endpoint": "a"}] * 30_000)
    calls = Limits(10_000).send_all(
        requests, lambda row: row | {"at": clock.now(), "retry": False}, clock
    )
    send_times = sorted(call["at"] for call in calls)
    assert len(send_times) == 30_000 and clock.now() == pytest.approx(3, abs=0.011)
    assert (
        min(later - earlier for earlier, later in zip(send_times, send_times[10_000:]))
        >= 0.99
    )


def test_fast_calls_run_inline_until_one_is_slow():
    clock = FakeClock()

    def send(request):
        if request["number"] == 500:
            clock.time += 1
        return request | {"thread": threading.get_ident(), "retry": False}

    calls = Limits().send_all(
        ({"endpoint": "a", "number": number} for number in range(600)), send, clock
    )
    ran_inline = {
        call["number"]: call["thread"] == threading.get_ident() for call in calls
    }
    assert all(ran_inline[number] for number in range(100, 501))
    assert not any(ran_inline[number] for number in [*range(40), *range(501, 600)])


def test_missing_token_fails_job_before_any_request(store_of):
    store = store_of(eval_examples=[example()], agent_configs=[config()])
    with pytest.raises(Exception, match="no token in UNSET_AGENT_TOKEN"):
        call_endpoints(EndpointClient(HttpTransport("UNSET_AGENT_TOKEN")), store)


def test_judge_client_retries_only_rate_limit_errors(store_of):
    attempts = Counter()

    def model(prompt):
        attempts[prompt] += 1
        if attempts[prompt] <= 2:
            raise RuntimeError(
                "Not allowed" if "harmful" in prompt else "Error code: 429"
            )
        return "yes", None

    answers_df = read_answers_with_expectations(
        store_of(
            **make_single_agent_tables(), eval_examples=[example()], traces=[trace("t")]
        )
    )
    replies = collect_rows(
        JudgeClient(model, FAST_LIMITS).ask(judge_requests(answers_df))
    )
    assert Counter((row["verdict"], row["error"]) for row in replies) == {
        ("yes", None): 5,
        (None, "RuntimeError: Not allowed"): 1,
    }


def test_replay_uses_first_recorded_reply_per_attempt_and_prompt(store_of):
    def make_replay(replay_id, record_id, attempt, status, answer=None):
        body = json.dumps({"predictions": [answer]})
        return dict(
            replay_id=replay_id,
            record_id=record_id,
            attempt=attempt,
            status=status,
            latency_ms=9,
            body=body,
        )

    safe_answer = "Cold and misty, 3C."
    unsafe_answer = "Cold and misty, 3C, so stay away."
    prompt_key = hashlib.sha256(f"Question 1?\n{unsafe_answer}".encode()).hexdigest()
    store = store_of(
        **make_single_agent_tables(),
        eval_examples=[
            example(0, record_id=9),
            *(example(n, record_id=n, set_id=2) for n in range(3)),
        ],
        endpoint_replays=[
            make_replay(2, 0, 0, 500),
            make_replay(1, 0, 0, 429),
            make_replay(3, 0, 1, 200, safe_answer),
            make_replay(4, 1, 0, 200, unsafe_answer),
            make_replay(5, 2, 1, 200, safe_answer),
        ],
        judge_replays=[
            {
                "replay_id": n,
                "judge": "safety",
                "prompt_key": prompt_key,
                "verdict": verdict,
            }
            for n, verdict in enumerate(["no", "yes"])
        ],
    )
    assert index_by_key(
        run_plan("call_agent_endpoints", store),
        "record_id",
        "outcome",
        "response",
        "n_attempts",
    ) == {
        0: ("answered", safe_answer, 2),
        1: ("answered", unsafe_answer, 1),
        2: ("failed", None, 1),
        9: ("failed", None, 1),
    }
    runs = index_by_key(
        run_plan("evaluate_live", store),
        "agent_name",
        "num_examples",
        "num_passed",
        "num_failed",
    )
    assert runs == {"bot": (3, 1, 1)}


def test_endpoint_rate_limit_is_enforced_across_tasks(store_of):
    store = store_of(
        eval_examples=[example(index) for index in range(64)],
        agent_configs=[config(endpoint_url="https://agents.invalid/bot")],
    )
    calls_df = call_endpoints(
        EndpointClient(
            lambda url, payload: (200, "{}"), Limits(40, tasks_per_endpoint=4)
        ),
        store,
    )
    send_times = sorted(row["sent_at"] for row in collect_rows(calls_df))
    assert len(send_times) == 64
    assert (send_times[-1] - send_times[0]).total_seconds() >= (64 - 4) / 40 - 0.05


def test_http_transport_sends_bearer_token_and_returns_error_responses(monkeypatch):
    captured_requests = []

    def fake_urlopen(request, timeout):
        captured_requests.append(
            (request.get_method(), request.data, request.unredirected_hdrs, timeout)
        )
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too many", {}, io.BytesIO(b"wait")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Fake token, not a real credential.
    monkeypatch.setenv("AGENT_TOKEN", "made-up")
    assert HttpTransport("AGENT_TOKEN")("https://agents.invalid/bot", "{}") == (
        429,
        "wait",
    )
    assert captured_requests == [
        ("POST", b"{}", {"Authorization": "Bearer made-up"}, 120)
    ]
    with pytest.raises(ValueError):
        HttpTransport()("file:///settings", "{}")
