"""Wide result rows: one per answer, with its overall verdict and text redacted for storage."""

from pyspark.sql import DataFrame

from scoreloom.operators.feedback import with_logged_feedback, with_overall_result
from scoreloom.operators.pairing import join_examples
from scoreloom.operators.payloads import decode, deduplicate_traces
from scoreloom.operators.secrets import redact
from scoreloom.schemas import EVAL_RESULTS


def result_rows(answers: DataFrame) -> DataFrame:
    """Convert joined, decoded answers to redacted `eval_results` rows, retaining `started_at` and `feedback`."""
    renamed = with_overall_result(answers).withColumnsRenamed(
        {"answer": "response", "usage_source": "token_usage_source"}
    )
    return redact(renamed, "response").select(
        *EVAL_RESULTS.schema.names, "started_at", "feedback"
    )


def build_logged_results(
    traces: DataFrame, runs: DataFrame, examples: DataFrame
) -> DataFrame:
    """Build `result_rows` from deduplicated traces, deriving verdicts from their logged feedback."""
    joined = deduplicate_traces(join_examples(traces, runs, examples))
    return result_rows(with_logged_feedback(decode(joined)))
