"""Predictors: the pluggable step that turns requests into normalised outputs."""

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import schemas
from scoreloom.operators import calls
from scoreloom.operators.payloads import TOKEN_COUNTS
from scoreloom.operators.rowwise import map_rows
from scoreloom.operators.skew import top_n_per_group

OUTPUT_COLUMNS = (
    *calls.REQUEST_KEY,
    "outcome",
    "response",
    "latency_ms",
    *calls.USAGE_COLUMNS,
)

# Takes rows with `run_id`, `ordinal` and `messages`; returns one row of `OUTPUT_COLUMNS` per request.
Predictor = Callable[[DataFrame], DataFrame]


def predict(
    requests: DataFrame, predictor: Predictor = calls.recorded_outputs
) -> DataFrame:
    """Return the output for each request. The default predictor reads it from the logged endpoint calls."""
    return predictor(requests).select(*OUTPUT_COLUMNS)


def function_predictor(function: Callable[[list[dict]], str | dict]) -> Predictor:
    """Create a predictor from a Python function that takes one request's messages.

    The function returns the answer, or a dict with `response` and optionally `latency_ms` and `usage`. Missing
    latency is measured and missing usage is estimated. If it raises, that request's outcome is 'failed'.
    """

    def predict_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            try:
                output = _call_with_timing(function, row["messages"])
            except Exception:
                output = {"outcome": "failed"}
            yield row | output

    def predictor(requests: DataFrame) -> DataFrame:
        deduped = top_n_per_group(
            requests.select(*calls.REQUEST_KEY, "messages"),
            calls.REQUEST_KEY,
            [F.desc("messages")],
        )
        outputs = map_rows(
            deduped,
            predict_partition,
            f"run_id string, ordinal bigint, messages {schemas.MESSAGES}, outcome string, answer string, "
            f"latency_ms double, usage {schemas.TOKEN_USAGE}",
        )
        usage = {
            name: F.expr(f"IF(outcome = 'answered', {name}, NULL)")
            for name in calls.USAGE_COLUMNS
        }
        return (
            calls.with_estimated_usage(outputs)
            .withColumns(usage)
            .withColumnRenamed("answer", "response")
        )

    return predictor


def _call_with_timing(
    function: Callable[[list[dict]], str | dict], messages: list[dict]
) -> dict:
    """Time the call and convert its result types here, so a malformed result fails only its own request."""
    start_time = time.perf_counter()
    raw_output = function(messages)
    elapsed_ms = (time.perf_counter() - start_time) * 1000
    output = raw_output if isinstance(raw_output, dict) else {"response": raw_output}
    usage = output.get("usage")
    return {
        "outcome": "answered",
        "answer": pa.scalar(output.get("response"), pa.string()).as_py(),
        "latency_ms": pa.scalar(
            output.get("latency_ms", elapsed_ms), pa.float64(), from_pandas=True
        ).as_py(),
        "usage": (
            {
                name: pa.scalar(usage.get(name), pa.int64()).as_py()
                for name in TOKEN_COUNTS
            }
            if usage
            else None
        ),
    }
