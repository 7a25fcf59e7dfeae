"""Tests for payloads, response bodies, retries and conversations. Inputs are synthetic, some deliberately malformed."""

import json
import math

import pytest

from scoreloom.operators import predictors, tokens
from tests.rows import (
    make_user_messages,
    call,
    example,
    index_by_key,
    collect_rows,
    make_payload,
    run_plan,
    trace,
    usage,
)


def decode_payloads(store_of, payloads, *columns):
    store = store_of(
        traces=[trace(str(index), response=text) for index, text in enumerate(payloads)]
    )
    decoded = index_by_key(run_plan("decode_payload", store), "trace_id", *columns)
    return {text: decoded[str(index)] for index, text in enumerate(payloads)}


def test_decodes_every_payload_kind(store_of):
    cases = {
        text: ("empty", None, "{}")
        for text in (None, "null", "false", " 0 ", "-0.0", '""', "[ ]", "{\n}")
    }
    invalid_json = (
        "",
        "42 apples",
        "true story",
        '{"response": "a"} x',
        '{"response": "cut',
        "{'response': 'a'}",
        "1, 2",
        "1]",
    )
    cases |= {text: ("text", text, text) for text in invalid_json}
    cases |= {
        '"caf\\u00e9"': ("value", "café", "café"),
        " 42": ("value", " 42", " 42"),
        '[{"response": "a"}]': ("value", '[{"response": "a"}]', '[{"response": "a"}]'),
        ' {"response": " a "}\n': ("object", " a ", " a "),
        '{"response": "", "content": "b"}': ("object", "", "b"),
        '{"response": 5, "content": ""}': (
            "object",
            None,
            '{"response": 5, "content": ""}',
        ),
        '{"Response": "a"}': ("object", None, '{"Response": "a"}'),
        '{"response": "a", "response": "b"}': ("object", "b", "b"),
    }
    assert decode_payloads(store_of, cases, "kind", "answer", "scored_text") == cases


def test_token_counts_accept_floats_and_strings_but_latency_must_be_numeric(store_of):
    cases = {
        make_payload(usage=usage(2.5, "3.5", " 12 "), latency_ms=0): (2, 4, 12, 0.0),
        make_payload(usage=usage(True, "n/a", [1]), latency_ms="800"): (
            None,
            None,
            None,
            None,
        ),
        make_payload(usage=usage(1e2, "1d", 2**60 + 1), latency_ms=True): (
            100,
            None,
            2**60 + 1,
            None,
        ),
        make_payload(usage="none", latency_ms=1.25e3): (None, None, None, 1250.0),
    }
    assert (
        decode_payloads(
            store_of,
            cases,
            "input_tokens",
            "output_tokens",
            "total_tokens",
            "reported_latency_ms",
        )
        == cases
    )


def test_measured_latency_overrides_reported_latency_unless_zero(store_of):
    durations = {"measured": 5.0, "zero": 0.0, "none": None, "nan": math.nan}
    store = store_of(
        traces=[
            trace(name, execution_duration=value) for name, value in durations.items()
        ]
        * 2
    )
    latencies = index_by_key(
        run_plan("decode_payload", store), "trace_id", "latency_ms"
    )
    assert latencies == {"measured": 5.0, "zero": 800.0, "none": 800.0, "nan": None}


def test_secret_spanning_length_limit_is_masked_before_truncation(store_of):
    # Fake value that only matches the format of an API key.
    text = "x" * 3985 + " sk-" + "a" * 40
    store = store_of(
        traces=[trace("t", response=make_payload(text))],
        eval_examples=[
            example(record_id=1, messages=make_user_messages(text + " and more")),
            example(record_id=2, messages=[]),
        ],
    )
    assert index_by_key(
        run_plan("redact_text", store), "id", "redacted", "truncated"
    ) == {
        "t": ("x" * 3985 + " [REDACTED]", False),
        "1": ("x" * 3985 + " [REDACTED] and... [truncated]", True),
        "2": (None, False),
    }


def parse_bodies(store_of, plan, bodies, *columns):
    store = store_of(
        endpoint_calls=[
            call(call_id=index, body=body) for index, body in enumerate(bodies)
        ]
    )
    parsed = index_by_key(run_plan(plan, store), "call_id", *columns)
    return {body: parsed.get(index) for index, body in enumerate(bodies)}


def test_extracts_answer_from_every_body_shape(store_of):
    cases = {
        body: ("invalid", None)
        for body in (None, "", "[]", '{"messages": [', '{"predictions": ["a"]} b')
    }
    cases |= {
        '{"messages": [{"content": "a"}, {"content": " b\\n"}], "predictions": ["c"]}': (
            "messages",
            " b\n",
        ),
        '{"messages": [{"content": "a"}, {"role": "tool"}]}': ("messages", ""),
        '{"messages": [{"content": null}]}': ("messages", None),
        '{"messages": [null]}': ("messages", ""),
        '{"messages": [1, {"content": [{"z": 1, "a": "é"}]}]}': (
            "messages",
            '[{"z":1,"a":"é"}]',
        ),
        '{"messages": [], "predictions": [{"content": "a"}, "b"]}': (
            "predictions",
            "a",
        ),
        '{"messages": "x", "predictions": ["null"]}': ("predictions", "null"),
        '{"predictions": [{"z": 1, "content": ""}]}': (
            "predictions",
            '{"z":1,"content":""}',
        ),
        '{"predictions": [{"content": 7}]}': ("predictions", '{"content":7}'),
        '{"predictions": [[1, 2], 3]}': ("predictions", "[1,2]"),
        '{"predictions": [null]}': ("predictions", "null"),
        '{ "predictions": [] }': ("body", '{ "predictions": [] }'),
    }
    assert parse_bodies(store_of, "extract_answer", cases, "shape", "answer") == cases


def test_extracts_reported_usage_or_falls_back_to_estimate(store_of):
    def make_body(**fields):
        return json.dumps({"predictions": ["nine char"]} | fields)

    cases = {
        make_body(usage={"prompt_tokens": 1, "input_tokens": 9, "output_tokens": 2}): (
            1,
            2,
            None,
            "endpoint_reported",
        ),
        make_body(usage={"prompt_tokens": None, "input_tokens": 9}): (
            None,
            None,
            None,
            "endpoint_reported",
        ),
        make_body(usage={"prompt_tokens": "1", "completion_tokens": 1.5}): (
            None,
            None,
            None,
            "endpoint_reported",
        ),
        make_body(usage={}, platform_output={"usage": {"total_tokens": 3}}): (
            None,
            None,
            3,
            "endpoint_reported",
        ),
        make_body(usage=[1], platform_output=None): (4, 2, 6, "estimated_chars"),
        "not json": None,
    }
    columns = ("input_tokens", "output_tokens", "total_tokens", "usage_source")
    assert parse_bodies(store_of, "extract_usage", cases, *columns) == cases


@pytest.fixture
def call_log(store_of):
    throttled_calls = [call(0, 0, 429), call(0, 1, 400, body="Error code: 429")]
    return store_of(
        endpoint_calls=[
            call(0, 3, 503),
            call(0, 2, 200, latency_ms=42.0),
            *throttled_calls * 2,
            *(call(1, attempt, 503) for attempt in range(7)),
            call(2, 0, None),
            call(2, 1, 200),
            call(3, 5, 429),
            call(4, 0, 200, body="<html>"),
        ]
    )


def test_first_non_retryable_call_determines_request_outcome(call_log):
    assert index_by_key(
        run_plan("call_outcomes", call_log),
        "ordinal",
        "outcome",
        "status",
        "n_retries",
        "backoff_s",
    ) == {
        0: ("ok", 200, 2, 3),
        1: ("exhausted", 503, 6, 61),
        2: ("failed", None, 0, 0),
        3: ("incomplete", None, 1, 30),
        4: ("ok", 200, 0, 0),
    }


def test_only_answered_requests_have_outputs(call_log):
    assert index_by_key(
        run_plan("predict_outputs", call_log),
        "ordinal",
        "outcome",
        "latency_ms",
        "total_tokens",
    ) == {
        0: ("answered", 42.0, 8),
        1: ("exhausted", None, None),
        2: ("failed", None, None),
        3: ("incomplete", None, None),
        4: ("bad_body", None, None),
    }


def test_function_predictor_isolates_errors_and_malformed_outputs_per_request(store_of):
    def agent(messages):
        return {
            "plain": "eight ch",
            "full": {"response": "hi", "latency_ms": 7, "usage": {"input_tokens": 5}},
            "malformed": {"response": "hi", "usage": {"input_tokens": "many"}},
        }[messages[-1]["content"]]

    questions = ["plain", "full", "malformed", "unknown"]
    store = store_of(
        endpoint_calls=[
            call(index, messages=make_user_messages(text))
            for index, text in enumerate(questions)
        ]
        * 2
    )
    outputs = run_plan(
        "predict_outputs", store, predictor=predictors.function_predictor(agent)
    )
    assert index_by_key(
        outputs,
        "ordinal",
        "outcome",
        "response",
        "input_tokens",
        "total_tokens",
        "usage_source",
    ) == {
        0: ("answered", "eight ch", 1, 3, "estimated_chars"),
        1: ("answered", "hi", 5, None, "endpoint_reported"),
        2: ("failed", None, None, None, None),
        3: ("failed", None, None, None, None),
    }


def test_counts_exact_tokens_without_truncation_when_usage_is_unreported(store_of):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"a": 0, "b": 1, "ab": 2, "\n": 3}, [("a", "b")])
    )
    tokenizer.enable_truncation(4)
    no_usage_call = call(
        call_id=1,
        messages=make_user_messages("abba") * 2,
        body=json.dumps({"predictions": ["ab" * 9000]}),
    )
    null_content_call = call(
        call_id=2, messages=None, body='{"messages": [{"content": null}]}'
    )
    excluded_calls = [
        call(body='{"usage": {"total_tokens": 1}}'),
        call(body="oops"),
        call(status=500),
    ]
    calls_df = store_of(
        endpoint_calls=[
            no_usage_call,
            no_usage_call,
            null_content_call,
            *excluded_calls,
        ]
    ).read("endpoint_calls")
    token_counts = collect_rows(
        tokens.count_unreported_tokens(
            calls_df, tokens.vocabulary_counter(tokenizer.to_str())
        )
    )
    assert index_by_key(
        token_counts, "call_id", "input_tokens", "output_tokens", "total_tokens"
    ) == {
        1: (7, 9000, 9007),
        2: (0, 0, 0),
    }


def test_encoding_counter_treats_special_tokens_as_plain_text(monkeypatch):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256}
    encoding = tiktoken.Encoding(
        "tiny", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={"<end>": 257}
    )
    monkeypatch.setattr(tiktoken, "get_encoding", {"tiny": encoding}.get)
    assert tokens.encoding_counter("tiny")()(["abba", "<end>", ""]) == [3, 5, 0]


def test_conversation_requests_handle_nulls_and_duplicate_turns(store_of):
    turns = [
        (1, 1, "user", "abcdefg"),
        (1, 1, "user", "abcdefg"),
        (1, 2, "assistant", None),
        (1, None, "user", "zzz"),
    ]
    turns += [(2, 1, "system", None), (3, 1, "user", "a"), (3, 2, "user", None)]
    store = store_of(
        conversations=[
            dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in turns
        ]
    )
    columns = ("n_messages", "last_user_message", "last_message", "input_tokens")
    assert index_by_key(
        run_plan("conversation_requests", store), "conv_id", *columns
    ) == {
        1: (3, "abcdefg", None, 3),
        2: (1, "", None, 0),
        3: (2, "", None, 1),
    }


def test_non_string_answer_preserves_original_json_literals(store_of):
    compact_json = '{"z🌞":"sun 🌞 \\u00e9 \\" , ]","small":0.0001,"a":[1.50,1e2,0.12345678901234567890123,null,{}]}'
    padded_json = compact_json.replace('":', '" :\n').replace("[", "[ ")
    cases = {
        f'{{"messages": [{{"content": 1}}, {{"content": 2, "content": {padded_json}}}], "after": []}}': compact_json,
        f'{{"before": {{"predictions": [0]}}, "predictions": [ {padded_json} , 2]}}': compact_json,
        '{"messages": [{"content": 1.50}]}': "1.50",
        '{"predictions": [null]}': "null",
    }
    calls = [call(call_id=index, body=body) for index, body in enumerate(cases)]
    answers = index_by_key(
        run_plan("extract_answer", store_of(endpoint_calls=calls)), "call_id", "answer"
    )
    assert answers == dict(enumerate(cases.values()))
