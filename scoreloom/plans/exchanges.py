"""Queries over recorded requests and answers: endpoint calls, trace payloads and conversations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.messages import last_message_content
from scoreloom.operators import calls, conversations, payloads, predictors, secrets
from scoreloom.plans.inputs import read_decoded_traces
from scoreloom.sources.tables import Store


def call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terminal attempt, outcome and wait time for each request in the call log."""
    return calls.call_outcomes(Store(spark, folder).read("endpoint_calls"))


def extract_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the answer from the response body of each successful call."""
    return calls.deduplicate_calls(_answered_calls(spark, folder)).select(
        "call_id", "shape", "answer"
    )


def extract_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported or estimated token usage of each successful call with a valid response body."""
    calls_with_usage = calls.deduplicate_calls(
        calls.with_usage(_answered_calls(spark, folder))
    )
    return calls_with_usage.filter("shape != 'invalid'").select(
        "call_id", *calls.USAGE_COLUMNS
    )


def predict_outputs(
    spark: SparkSession,
    folder: str,
    predictor: predictors.Predictor = calls.recorded_outputs,
) -> DataFrame:
    """Return the normalised `predictor` output for each logged request, using the recorded output by default."""
    return predictors.predict(Store(spark, folder).read("endpoint_calls"), predictor)


def conversation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's question, last message and estimated input tokens."""
    return conversations.conversation_requests(
        Store(spark, folder).read("conversations")
    )


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the answer, text to score, latency and token counts from each trace's payload."""
    return _distinct_payloads(Store(spark, folder)).select(
        "trace_id", *payloads.DECODED_COLUMNS
    )


def redact_text(spark: SparkSession, folder: str) -> DataFrame:
    """Redact and truncate every example request and recorded answer for storage or display."""
    store = Store(spark, folder)
    requests = store.read("eval_examples").select(
        F.lit("request"),
        F.expr("CAST(record_id AS string)"),
        last_message_content("messages"),
    )
    responses = _distinct_payloads(store).select(
        F.lit("response"), "trace_id", "answer"
    )
    return secrets.redact(
        requests.union(responses).toDF("source", "id", "redacted"),
        "redacted",
        flag="truncated",
    )


def secret_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count unredacted secrets in traces by agent and secret pattern."""
    store = Store(spark, folder)
    return secrets.secret_exposure(
        read_decoded_traces(store), store.read("agent_registry")
    )


def _distinct_payloads(store: Store) -> DataFrame:
    """Deduplicate traces, then decode them. Decoding first would not shrink the rows when the text is retained."""
    return payloads.decode(payloads.deduplicate_traces(store.read("traces")))


def _answered_calls(spark: SparkSession, folder: str) -> DataFrame:
    return calls.with_answer(
        Store(spark, folder).read("endpoint_calls").filter("status < 400")
    )
