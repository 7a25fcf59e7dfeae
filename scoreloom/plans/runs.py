"""Plans for tracked runs: results based on logged feedback, and evaluation with the scorer suite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.jobs import evaluate
from scoreloom.names import DRY_RUN
from scoreloom.operators import feedback, summary, tags
from scoreloom.operators.payloads import deduplicate_traces
from scoreloom.operators.results import build_logged_results
from scoreloom.plans.inputs import read_decoded_traces, paired, read_matched_traces
from scoreloom.sources.tables import Store

_SUMMARY_COLUMNS = ("num_passed", "num_failed", "overall_pass_rate")


def tag_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tags of every tracked run."""
    return tags.explode_tags(Store(spark, folder).read("tracking_runs"))


def search_runs_by_tag(
    spark: SparkSession, folder: str, key: str = "run_type", value: str = DRY_RUN
) -> DataFrame:
    """Filter tracked runs by tag, returning dry runs by default."""
    matching_runs = tags.filter_runs_by_tag(
        Store(spark, folder).read("tracking_runs"), key, value
    )
    return matching_runs.select(
        "run_id", "agent_name", "run_source", "started_at", "tags.run_type"
    )


def pair_results(spark: SparkSession, folder: str) -> DataFrame:
    """Join each recorded answer to the example with the same ordinal in the run's evaluation set."""
    return read_matched_traces(Store(spark, folder)).select(
        "trace_id",
        "run_id",
        "ordinal",
        "agent_name",
        "record_id",
        "example_id",
        "category",
        "expected_behavior",
        "run_date",
    )


def scores_long(spark: SparkSession, folder: str) -> DataFrame:
    """Explode logged trace feedback into one row per entry, with its verdict and numeric value."""
    return feedback.explode_feedback(
        feedback.with_logged_feedback(read_matched_traces(Store(spark, folder)))
    ).select(
        "trace_id",
        "position",
        "run_id",
        "example_id",
        "category",
        "scorer_name",
        "value",
        "numeric_value",
        "pass_fail",
        "rationale",
    )


def scorer_means(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate logged feedback by traced run and scorer."""
    return feedback.scorer_means(scores_long(spark, folder))


def result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build a redacted result row for each recorded answer, with pass/fail based on its logged feedback."""
    store = Store(spark, folder)
    results = build_logged_results(
        store.read("traces"), store.read("tracking_runs"), store.read("eval_examples")
    )
    return results.select(
        "trace_id",
        "run_id",
        "agent_name",
        "example_id",
        "category",
        "expected_behavior",
        "request",
        "response",
        "latency_ms",
        "input_tokens",
        "output_tokens",
        "total_tokens",
        "token_usage_source",
        "estimated_cost_usd",
        "overall_pass",
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each traced run's pass rate (from logged feedback), latency percentiles, cost and token usage."""
    store = Store(spark, folder)
    scored_traces = feedback.with_overall_result(
        feedback.with_logged_feedback(read_decoded_traces(store))
    )
    return summary.summarise_runs(
        paired(store, deduplicate_traces(scored_traces)), sized_by=store.read("traces")
    )


def evaluate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Score each traced run with the full suite, then summarise, gate and write it to a scratch history."""
    options = evaluate.Options(history=Store.scratch(spark, "evaluation"))
    return evaluate.evaluate_traces(Store(spark, folder), options).runs.selectExpr(
        "tracking_run_id AS run_id",
        "agent_name",
        "num_examples",
        *_SUMMARY_COLUMNS,
        *summary.PERCENTILES,
        "avg_cost_usd",
        "total_cost_usd",
        "total_tokens",
        "violations",
    )


def evaluate_from_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each run in the call log from its raw requests and responses, and write it to a scratch history."""
    options = evaluate.Options(history=Store.scratch(spark, "evaluation"))
    return evaluate.evaluate_calls(Store(spark, folder), options).runs.selectExpr(
        "tracking_run_id AS run_id",
        "agent_name",
        "num_examples",
        "num_examples - num_passed - num_failed AS num_unanswered",
        *_SUMMARY_COLUMNS,
        "p90_latency_ms",
        "avg_cost_usd",
        "total_tokens",
        "violations",
    )


def evaluate_dry_run(spark: SparkSession, folder: str, limit: int = 3) -> DataFrame:
    """Smoke-test the first `limit` examples of each set and return the failed and errored scorers per answer."""
    options = evaluate.Options(
        limit=limit, dry_run=True, history=Store.scratch(spark, "dry-run")
    )
    evaluation = evaluate.evaluate_traces(Store(spark, folder), options)
    notes = evaluation.runs.select(F.expr("source_run_id AS run_id"), "notes")
    return (
        feedback.with_failed_and_errored_scorers(evaluation.results)
        .join(notes, "run_id")
        .select(
            "trace_id",
            "run_id",
            "example_id",
            "overall_pass",
            "failed_scorers",
            "errored_scorers",
            "notes",
        )
    )
