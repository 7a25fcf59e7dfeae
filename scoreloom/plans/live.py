"""Simulated live runs that use `endpoint_replays` and `judge_replays` in place of the real services."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.jobs import evaluate
from scoreloom.operators import calls
from scoreloom.plans.inputs import DEFAULT_AS_OF
from scoreloom.sources.replays import ReplayEndpointClient, ReplayJudgeClient
from scoreloom.sources.tables import Store


def call_agent_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each stored example with rate limiting and retries; return its outcome, answer, latency and usage."""
    store = Store(spark, folder)
    examples = store.read("eval_examples").withColumn(
        "run_id", F.expr("CAST(record_id AS string)")
    )
    call_log = ReplayEndpointClient(store.read("endpoint_replays")).call(
        examples, store.read("agent_configs")
    )
    attempt_counts = call_log.groupBy("run_id", "ordinal", "agent_name").agg(
        F.expr("count(*) AS n_attempts")
    )
    outputs = attempt_counts.join(
        calls.recorded_outputs(call_log), ["run_id", "ordinal"]
    )
    return outputs.selectExpr(
        "CAST(run_id AS bigint) AS record_id", "* EXCEPT (run_id)"
    )


def evaluate_live(
    spark: SparkSession,
    folder: str,
    started_at: datetime = datetime.combine(DEFAULT_AS_OF, time(), UTC),
) -> DataFrame:
    """Run each agent on its latest evaluation set, then judge, score, gate and save the run to a scratch store."""
    store = Store(spark, folder)
    scratch = Store.scratch(spark, "live")
    endpoint_client = ReplayEndpointClient(store.read("endpoint_replays"))
    judge_client = ReplayJudgeClient(store.read("judge_replays"))
    run_config = evaluate.LiveRunConfig(
        endpoint_client, judge_client, tracking=scratch, started_at=started_at
    )
    return evaluate.evaluate_live(
        store, run_config, evaluate.Options(history=scratch)
    ).runs.select(
        "agent_name",
        "num_examples",
        "num_passed",
        "num_failed",
        "overall_pass_rate",
        "total_tokens",
        "violations",
    )
