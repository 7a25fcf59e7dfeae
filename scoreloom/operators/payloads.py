"""Decode the response payloads recorded on traces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import json_values
from scoreloom.functions.json_values import at
from scoreloom.operators.skew import top_n_per_group

_KEY_COLUMNS = ("trace_id", "run_id", "ordinal", "agent_name")

TOKEN_COUNTS = ("input_tokens", "output_tokens", "total_tokens")
DECODED_COLUMNS = (
    "kind",
    "answer",
    "scored_text",
    "reported_latency_ms",
    "latency_ms",
    *TOKEN_COUNTS,
    "usage_source",
)


def deduplicate_traces(traces: DataFrame) -> DataFrame:
    """Deduplicate by `trace_id`, since a trace can be delivered more than once.

    This shuffles every column used downstream, so apply it where the rows are narrow.
    """
    return traces.dropDuplicates(["trace_id"])


def trace_keys(traces: DataFrame) -> DataFrame:
    """Return the distinct keys that join each trace to its run, example, prices and verdicts."""
    return traces.select(*_KEY_COLUMNS).distinct()


def with_payloads(keys: DataFrame, traces: DataFrame) -> DataFrame:
    """Join rows derived from `trace_keys` to the remaining trace columns and decode the payloads.

    Payloads make up most of a trace's size. Joining them last needs only one shuffle, which also deduplicates them.
    """
    payloads = top_n_per_group(traces.drop(*_KEY_COLUMNS[1:]), ["trace_id"], [F.lit(0)])
    return decode(keys.join(payloads, "trace_id"))


def decode(traces: DataFrame) -> DataFrame:
    """Parse each trace's `response` once and replace it with `DECODED_COLUMNS`.

    A payload should be a JSON object, but may be another JSON value, plain or truncated text, or empty;
    `kind` records which. `answer` is the value stored in the history. `scored_text` is the scorer input: it
    falls back to other fields and to the raw text, and is never null. `latency_ms` uses the tracer's
    measurement, falling back to the agent's `reported_latency_ms`.
    """
    kind = (
        F.when(json_values.is_empty("response"), "empty")
        .when(F.isnull("document"), "text")
        .when(json_values.is_object("response"), "object")
        .otherwise("value")
    )
    fields = {
        "kind": kind,
        "_response": json_values.string(at("response")),
        "reported_latency_ms": json_values.number(at("latency_ms")),
        "usage_source": json_values.string(at("usage_source")),
        **{name: json_values.count_at(f"usage.{name}") for name in TOKEN_COUNTS},
    }
    payload_text = F.coalesce(json_values.string(at()), "response")
    answer = F.when(F.expr("kind = 'object'"), F.col("_response")).when(
        F.expr("kind != 'empty'"), payload_text
    )
    fallback = F.coalesce(
        F.nullif(json_values.string(at("content")), F.lit("")), "response"
    )
    scored_text = (
        F.when(F.expr("kind = 'empty'"), "{}")
        .when(F.expr("kind != 'object' OR _response != ''"), answer)
        .otherwise(fallback)
    )
    latency = F.expr(
        "nanvl(coalesce(nullif(execution_duration, 0), reported_latency_ms), NULL)"
    )
    return (
        json_values.with_parsed_json(traces, "response")
        .withColumns(fields)
        .withColumns(
            {"answer": answer, "scored_text": scored_text, "latency_ms": latency}
        )
        .drop("response", "document", "_response")
    )
