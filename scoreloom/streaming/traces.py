"""Streaming jobs over traces. Runs, examples, agent configs and tool data are reloaded for every micro-batch."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom import schemas
from scoreloom.jobs.quarantine import Quarantine, incomplete_scores, unpaired_traces
from scoreloom.operators import feedback
from scoreloom.operators.expectations import with_run_expectations
from scoreloom.operators.gates import DEFAULT_GATES, QualityGates, check_gates
from scoreloom.operators.pairing import EXAMPLE_KEY, join_examples
from scoreloom.operators.payloads import decode, deduplicate_traces
from scoreloom.operators.scorers.cost import with_prices
from scoreloom.operators.scorers.suite import with_code_scores
from scoreloom.operators.skew import lookup
from scoreloom.operators.summary import summarise_runs
from scoreloom.operators.tool_data import parse_files
from scoreloom.schemas import TableSpec
from scoreloom.session import run_concurrently, held
from scoreloom.sources.tables import Store
from scoreloom.streaming.parking import PendingTraceStore, lookup_runs_and_examples
from scoreloom.streaming.runner import Pace, start

TRACE_SCORES = TableSpec(
    "trace_scores",
    """trace_id string NOT NULL, run_id string NOT NULL, fact_verdict string, coverage_ratio double,
    within_budget string, total_tokens bigint, estimated_cost_usd double, request_time timestamp, run_date date""",
    partition="run_date",
)
LOGGED_SCORES = TableSpec(
    "logged_scores",
    f"trace_id string NOT NULL, position int NOT NULL, request_time timestamp, {schemas.EVAL_SCORES_LONG.columns}",
    partition="run_date",
)
SEEN_RESULTS = TableSpec(
    "seen_results",
    """trace_id string NOT NULL, run_id string NOT NULL, agent_name string, started_at timestamp, set_id bigint,
    ordinal bigint, overall_pass boolean, latency_ms double, estimated_cost_usd double, input_tokens bigint,
    output_tokens bigint, total_tokens bigint, run_date date""",
    partition="run_date",
    sort_by=("run_id",),
)
LIVE_RUNS = TableSpec(
    "live_runs",
    """run_id string NOT NULL, agent_name string, num_examples int, num_passed int, num_failed int,
    overall_pass_rate double, p90_latency_ms double, avg_cost_usd double, n_pending int, gates_passed boolean,
    run_date date""",
    partition="run_date",
    log_key=("run_id",),
)


def score_traces(
    source: Store,
    output: Store,
    pace: Pace = Pace(),
    gates: QualityGates = DEFAULT_GATES,
) -> StreamingQuery:
    """Append code-based scores for incoming traces to `trace_scores`, buffering traces that arrive before their run."""
    table = output.table(TRACE_SCORES).prepare()
    pending_store = PendingTraceStore("score_traces", source, output)

    def score_batch(traces: DataFrame, runs: DataFrame, examples: DataFrame) -> None:
        configs = source.read("agent_configs")
        answers = decode(join_examples(deduplicate_traces(traces), runs, examples))
        with_expectations = with_run_expectations(
            answers, configs, parse_files(source.read("tool_data"))
        )
        scores = with_code_scores(
            with_prices(with_expectations, configs, "answer_agent"), gates
        ).selectExpr(
            "trace_id",
            "run_id",
            "request_time",
            "run_date",
            "fact_verdict",
            "ratio AS coverage_ratio",
            "within_budget",
            "resolved.total_tokens",
            "cost_usd AS estimated_cost_usd",
        )
        with held(scores):
            table.append_new(scores, ["trace_id"], "request_time")

    stream_df = pending_store.arriving(pace).drop("assessments")
    return start(
        "score_traces",
        stream_df,
        partial(pending_store.apply, score_batch),
        output,
        pace,
        [pending_store.table],
    )


def append_logged_scores(
    source: Store, output: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Append the feedback logged on incoming traces to `logged_scores`, partitioned by run date.

    Traces without a matching run or example, and feedback without a name, are quarantined.
    """
    table = output.table(LOGGED_SCORES).prepare()
    quarantine = Quarantine(output)

    def process_batch(batch: DataFrame, _: int) -> None:
        with held(deduplicate_traces(batch)) as traces:
            matched = join_examples(
                feedback.with_logged_feedback(traces),
                *lookup_runs_and_examples(traces, source),
            )
            scores = feedback.explode_feedback(matched)
            rejected = unpaired_traces(traces, matched).unionByName(
                incomplete_scores(scores, table)
            )
            run_concurrently(
                output.spark,
                lambda: table.append_new(
                    table.acceptable(scores), ["trace_id", "position"], "request_time"
                ),
                lambda: quarantine.add(rejected),
            )

    required_columns = (
        "trace_id",
        "run_id",
        "ordinal",
        "agent_name",
        "request_time",
        "assessments",
    )
    stream_df = (
        source.table("traces")
        .read_stream(pace.files_per_batch)
        .select(*required_columns)
    )
    return start("append_logged_scores", stream_df, process_batch, output, pace)


def watch_run_gates(
    source: Store,
    output: Store,
    pace: Pace = Pace(),
    gates: QualityGates = DEFAULT_GATES,
) -> StreamingQuery:
    """Upsert each run's summary, pending example count and quality gate status into `live_runs`."""
    seen_results, live_runs = (
        output.table(spec).prepare() for spec in (SEEN_RESULTS, LIVE_RUNS)
    )
    pending_store = PendingTraceStore("watch_run_gates", source, output)

    def update_summaries(
        batch_id: int, traces: DataFrame, runs: DataFrame, examples: DataFrame
    ) -> None:
        judged = feedback.with_overall_result(
            feedback.with_logged_feedback(decode(traces))
        )
        matched = join_examples(deduplicate_traces(judged), runs, examples)
        with held(matched.select(SEEN_RESULTS.schema.names)) as batch_results:
            extent = seen_results.append_new(batch_results, ["trace_id"], "started_at")
            # Exact percentiles cannot be updated incrementally, so recompute each affected run's summary.
            results_in_range = seen_results.read(extent.partitions).filter(
                extent.covers("started_at")
            )
            results = lookup(
                results_in_range,
                batch_results.select("run_id").distinct(),
                ["run_id"],
                "left_semi",
            )
            summaries = check_gates(summarise_runs(results), gates).withColumnRenamed(
                "passed", "gates_passed"
            )
            live_runs.log_changes(
                summaries.join(_count_pending_examples(results, examples), "run_id"),
                batch_id,
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pending_store.apply(partial(update_summaries, batch_id), batch, batch_id)

    stream_df = pending_store.arriving(pace).drop("spans")
    return start(
        "watch_run_gates",
        stream_df,
        process_batch,
        output,
        pace,
        [live_runs, pending_store.table],
    )


def _count_pending_examples(results: DataFrame, examples: DataFrame) -> DataFrame:
    """Count the examples in each run's evaluation set that have no trace yet."""
    counts_by_key = examples.groupBy(*EXAMPLE_KEY).agg(F.expr("count(*) AS n_examples"))
    set_sizes = counts_by_key.groupBy("set_id").agg(
        F.expr("sum(n_examples) AS set_size")
    )
    traced_counts = (
        lookup(
            results.select("run_id", *EXAMPLE_KEY).distinct(),
            counts_by_key,
            EXAMPLE_KEY,
        )
        .groupBy("run_id", "set_id")
        .agg(F.expr("coalesce(sum(n_examples), 0) AS n_traced"))
    )
    return lookup(traced_counts, set_sizes, ["set_id"]).selectExpr(
        "run_id", "coalesce(set_size, 0) - n_traced AS n_pending"
    )
