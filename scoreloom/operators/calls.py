"""Endpoint call logs: resolving each request's final attempt and parsing its response body."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import json_values, messages, retries
from scoreloom.functions.json_values import at
from scoreloom.functions.text import estimated_tokens
from scoreloom.operators.payloads import TOKEN_COUNTS
from scoreloom.operators.skew import GroupOrdering, top_n_per_group

REQUEST_KEY = ("run_id", "ordinal")
USAGE_COLUMNS = (*TOKEN_COUNTS, "usage_source")
REPORTED = "endpoint_reported"
ESTIMATED = "estimated_chars"

_OUTCOME_SQL = """CASE
    WHEN NOT settles THEN 'incomplete'
    WHEN status < 400 THEN 'ok'
    WHEN retryable THEN 'exhausted'
    ELSE 'failed'
END"""


def deduplicate_calls(df: DataFrame) -> DataFrame:
    """Deduplicate logged calls by `call_id`."""
    return df.dropDuplicates(["call_id"])


def call_outcomes(calls: DataFrame) -> DataFrame:
    """Return one row per request with its final call, outcome, retry count and total backoff."""
    attempts = _with_outcome(calls).select(
        *REQUEST_KEY, "attempt", "call_id", "status", "latency_ms", "settles", "outcome"
    )
    ordered_attempts = GroupOrdering(
        REQUEST_KEY, ["attempt", "call_id"], calls
    ).running_total(attempts.distinct(), F.expr("int(settles)"), "n_settled")
    final_call_filter = "FILTER (WHERE settles AND n_settled = 1)"
    is_before_final = F.expr("n_settled = 0")
    return ordered_attempts.groupBy(*REQUEST_KEY).agg(
        F.expr(f"max(call_id) {final_call_filter} AS call_id"),
        F.expr(f"max(status) {final_call_filter} AS status"),
        F.expr(f"max(nanvl(latency_ms, NULL)) {final_call_filter} AS latency_ms"),
        F.expr(f"coalesce(max(outcome) {final_call_filter}, 'incomplete') AS outcome"),
        F.count_if(is_before_final).cast("int").alias("n_retries"),
        F.sum(F.when(is_before_final, retries.backoff_seconds()).otherwise(0)).alias(
            "backoff_s"
        ),
    )


def with_answer(calls: DataFrame) -> DataFrame:
    """Add the `answer` extracted from each call's body, the response `shape` and the parsed `document`.

    Chat endpoints return the answer in the last message, model endpoints in the first prediction. Non-string
    values are read from the raw JSON, which unlike VARIANT preserves formatting and key order.
    """
    array_columns = {
        f"_{field}": F.expr(at(field, "array<variant>"))
        for field in ("messages", "predictions")
    }
    shape = (
        F.when(~json_values.is_object("body"), "invalid")
        .when(F.size("_messages") > 0, "messages")
        .when(F.size("_predictions") > 0, "predictions")
        .otherwise("body")
    )
    content_schema = F.schema_of_variant("_content")
    last_message = (
        F.when(content_schema.isNull(), "")
        .when(content_schema.isin("STRING", "VOID"), F.col("_content").cast("string"))
        .otherwise(
            json_values.raw_json_at(
                "body", "messages", F.size("_messages") - 1, "content"
            )
        )
    )
    first_prediction = F.coalesce(
        F.nullif(json_values.string(at("predictions[0].content")), F.lit("")),
        json_values.string(at("predictions[0]")),
        json_values.raw_json_at("body", "predictions", 0),
    )
    answer = (
        F.when(F.expr("shape = 'messages'"), last_message)
        .when(F.expr("shape = 'predictions'"), first_prediction)
        .when(F.expr("shape = 'body'"), F.col("body"))
    )
    content = F.expr("variant_get(try_element_at(_messages, -1), '$.content')")
    return (
        json_values.with_parsed_json(calls, "body")
        .withColumns(array_columns)
        .withColumns({"shape": shape, "_content": content})
        .withColumn("answer", answer)
        .drop("_content", *array_columns)
    )


def with_usage(parsed_calls: DataFrame) -> DataFrame:
    """Add the `USAGE_COLUMNS` to the output of `with_answer`, estimating from text length if usage is not reported.

    Endpoints use two naming conventions for token counts. The fallback key applies only if the first is
    absent: an explicit JSON null is a VARIANT null, which `coalesce` does not skip.
    """
    top_level, nested = (
        at(path, "map<string, variant>") for path in ("usage", "platform_output.usage")
    )
    reported_usage = F.struct(
        json_values.integer(
            "coalesce(_usage.prompt_tokens, _usage.input_tokens)"
        ).alias("input_tokens"),
        json_values.integer(
            "coalesce(_usage.completion_tokens, _usage.output_tokens)"
        ).alias("output_tokens"),
        json_values.integer("_usage.total_tokens").alias("total_tokens"),
    )
    return with_estimated_usage(
        parsed_calls.withColumn(
            "_usage",
            F.expr(
                f"CASE WHEN size({top_level}) > 0 THEN {top_level} WHEN size({nested}) > 0 THEN {nested} END"
            ),
        )
        .withColumn("usage", F.when(F.isnotnull("_usage"), reported_usage))
        .drop("_usage")
    )


def with_estimated_usage(df: DataFrame) -> DataFrame:
    """Flatten the `usage` struct into the `USAGE_COLUMNS`; where it is null, estimate from `messages` and `answer`."""
    input_tokens = estimated_tokens(F.length(messages.full_text(F.col("messages"))))
    output_tokens = estimated_tokens(F.length("answer"))
    is_reported = F.isnotnull("usage")
    token_counts = {
        name: F.when(is_reported, F.col(f"usage.{name}")).otherwise(estimate)
        for name, estimate in zip(
            TOKEN_COUNTS, (input_tokens, output_tokens, input_tokens + output_tokens)
        )
    }
    source = F.when(is_reported, REPORTED).otherwise(ESTIMATED)
    return df.withColumns({**token_counts, "usage_source": source}).drop("usage")


def recorded_outputs(calls: DataFrame) -> DataFrame:
    """Return one row per request with its `outcome` and, if 'answered', its response, latency and usage.

    Bodies are parsed first so that only the extracted fields are shuffled.
    """
    outcome = F.expr(
        "CASE WHEN outcome != 'ok' THEN outcome WHEN shape = 'invalid' THEN 'bad_body' ELSE 'answered' END"
    )
    output_exprs = {
        "response": "answer",
        "latency_ms": "nanvl(latency_ms, NULL)",
        **{name: name for name in USAGE_COLUMNS},
    }
    attempts = with_usage(with_answer(_with_outcome(calls))).withColumn(
        "outcome", outcome
    )
    # Keep the earliest terminal attempt. If there is none, any attempt marks the request as incomplete.
    return top_n_per_group(
        attempts, REQUEST_KEY, [F.desc("settles"), "attempt", "call_id"]
    ).selectExpr(
        *REQUEST_KEY,
        "outcome",
        *(
            f"IF(outcome = 'answered', {value}, NULL) AS {name}"
            for name, value in output_exprs.items()
        ),
    )


def _with_outcome(calls: DataFrame) -> DataFrame:
    """Add the retry flags and the request's `outcome`, assuming this call is its last attempt."""
    flags = {"retryable": retries.is_retryable(), "settles": retries.is_final_attempt()}
    return calls.withColumns(flags).withColumn("outcome", F.expr(_OUTCOME_SQL))
