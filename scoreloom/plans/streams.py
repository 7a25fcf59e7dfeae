"""Plans that run the streaming jobs over all currently available files and return their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.schemas import TableSpec
from scoreloom.sources.tables import Store
from scoreloom.streaming import alerts, judging, throttling, traces


def stream_score_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed traces with the code-based scorers."""
    return _run_available_now(
        spark, folder, traces.score_traces, traces.TRACE_SCORES
    ).drop("request_time")


def stream_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append feedback from streamed traces to the score table and return totals per day and scorer."""
    return (
        _run_available_now(
            spark,
            folder,
            traces.append_logged_scores,
            traces.LOGGED_SCORES,
            keep_dates=True,
        )
        .groupBy("run_date", "scorer_name")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT trace_id) AS n_traces"),
            F.expr("count_if(pass_fail = 'pass') AS n_pass"),
            F.expr("count_if(pass_fail = 'fail') AS n_fail"),
            F.expr("sum(numeric_value) AS numeric_sum"),
        )
    )


def stream_run_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live summary and gate status of every run with streamed traces."""
    return _run_available_now(spark, folder, traces.watch_run_gates, traces.LIVE_RUNS)


def stream_throttling(spark: SparkSession, folder: str) -> DataFrame:
    """Return call counts and rate-limit alerts per agent and ten-minute window."""
    return _run_available_now(
        spark, folder, throttling.watch_throttling, throttling.THROTTLING
    )


def stream_judge_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Report which judges returned a verdict on each trace within ten minutes."""
    return _run_available_now(
        spark, folder, judging.match_judge_replies, judging.JUDGED_TRACES
    )


def stream_deviation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the two-sigma alerts that remain active after all run summaries are processed."""
    return _run_available_now(
        spark, folder, alerts.raise_deviation_alerts, alerts.ALERTS
    )


def _run_available_now(
    spark: SparkSession,
    folder: str,
    job: Callable[[Store, Store], StreamingQuery],
    result: TableSpec,
    keep_dates: bool = False,
) -> DataFrame:
    output = Store.scratch(spark, result.name)
    job(Store(spark, folder), output).awaitTermination()
    return (
        output.read(result)
        if keep_dates
        else output.read(result).drop(result.partition)
    )
