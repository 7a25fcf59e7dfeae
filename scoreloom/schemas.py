"""Explicit schemas for the stored tables. Schema inference is never used."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and storage layout of a table.

    `columns` is a DDL string in which NOT NULL marks required columns. `partition` names the partition column. If
    `dated_by` is set, writers derive it from that timestamp's UTC date (or month, if `monthly`). If `bucketed_by` is
    set, they derive it as a hash bucket of that column. Files are sorted by `sort_by`, so that point lookups can skip
    most rows using Parquet statistics.

    A table with a `log_key` is an append-only changelog: the latest row for each key supersedes all earlier rows with
    that key.
    """

    name: str
    columns: str
    partition: str | None = None
    dated_by: str | None = None
    monthly: bool = False
    bucketed_by: str | None = None
    sort_by: tuple[str, ...] = ()
    log_key: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


MESSAGES = "array<struct<role: string, content: string>>"
SPEC = (
    "struct<category: string, locations: array<string>, expected_tools: array<string>, "
    "tool_match_mode: string, expected_behavior: string>"
)
TAGS = "struct<example_id: string, category: string>"
TOKEN_USAGE = (
    "struct<input_tokens: bigint, output_tokens: bigint, total_tokens: bigint>"
)
SPANS = "array<struct<name: string, span_type: string, argument: string>>"
ASSESSMENTS = "array<struct<assessment_name: string, feedback: struct<value: string>, rationale: string>>"
FEEDBACK = "array<struct<scorer_name: string, value: string, rationale: string>>"

AGENT_CONFIGS = TableSpec(
    "agent_configs",
    """entry_no bigint NOT NULL, agent_name string NOT NULL, description string,
    endpoint_name string NOT NULL, endpoint_url string, data_file string, tools array<string>,
    supported_locations array<string>, eval_dataset_table string NOT NULL,
    input_usd_per_1m double NOT NULL, output_usd_per_1m double NOT NULL""",
)
AGENT_REGISTRY = TableSpec(
    "agent_registry",
    """agent_name string NOT NULL, endpoint_name string NOT NULL, endpoint_url string, tools array<string>,
    supported_locations array<string>, owner string, registered_at timestamp NOT NULL,
    updated_at timestamp NOT NULL""",
)
TOOL_DATA = TableSpec("tool_data", "data_file string NOT NULL, content string NOT NULL")
EVAL_EXAMPLES = TableSpec(
    "eval_examples",
    f"""record_id bigint NOT NULL, set_id bigint NOT NULL, ordinal bigint NOT NULL,
    agent_name string NOT NULL, messages {MESSAGES}, spec {SPEC}, tags {TAGS}, set_bucket int""",
    partition="set_bucket",
    bucketed_by="set_id",
    sort_by=("set_id", "ordinal"),
)
EVAL_SET_LINES = TableSpec(
    "eval_set_lines",
    "set_id bigint NOT NULL, line_no bigint NOT NULL, agent_name string NOT NULL, raw_line string NOT NULL",
)
CONVERSATIONS = TableSpec(
    "conversations", "conv_id bigint NOT NULL, turn bigint, role string, text string"
)

TRACKING_RUNS = TableSpec(
    "tracking_runs",
    """run_id string NOT NULL, agent_name string NOT NULL, set_id bigint, run_source string NOT NULL,
    triggered_by string, git_sha string, dry_run boolean NOT NULL, tag_args array<string>,
    started_at timestamp NOT NULL, finished_at timestamp, start_date date""",
    partition="start_date",
    dated_by="started_at",
)
TRACES = TableSpec(
    "traces",
    f"""trace_id string NOT NULL, run_id string, ordinal bigint, agent_name string NOT NULL,
    request_time timestamp NOT NULL, response string, execution_duration double, token_usage {TOKEN_USAGE},
    total_cost_usd double, spans {SPANS}, assessments {ASSESSMENTS}, request_date date""",
    partition="request_date",
    dated_by="request_time",
    sort_by=("run_id",),
)
ENDPOINT_CALLS = TableSpec(
    "endpoint_calls",
    f"""call_id bigint NOT NULL, run_id string NOT NULL, ordinal bigint NOT NULL, agent_name string NOT NULL,
    attempt int NOT NULL, sent_at timestamp NOT NULL, messages {MESSAGES}, status int, latency_ms double,
    body string, sent_date date""",
    partition="sent_date",
    dated_by="sent_at",
    sort_by=("run_id",),
)
JUDGE_REPLIES = TableSpec(
    "judge_replies",
    """reply_id bigint NOT NULL, run_id string NOT NULL, ordinal bigint NOT NULL, judge string NOT NULL,
    verdict string, rationale string, replied_at timestamp NOT NULL, reply_date date""",
    partition="reply_date",
    dated_by="replied_at",
    sort_by=("run_id",),
)
ENDPOINT_REPLAYS = TableSpec(
    "endpoint_replays",
    """replay_id bigint NOT NULL, record_id bigint NOT NULL, attempt int NOT NULL, status int, latency_ms double,
    body string""",
)
JUDGE_REPLAYS = TableSpec(
    "judge_replays",
    "replay_id bigint NOT NULL, judge string NOT NULL, prompt_key string NOT NULL, verdict string, rationale string",
)
GATE_LIMITS = TableSpec(
    "gate_limits",
    "min_pass_rate double NOT NULL, max_p90_latency_ms double NOT NULL, max_avg_cost_usd double NOT NULL",
)

EVAL_RUNS = TableSpec(
    "eval_runs",
    """run_id string NOT NULL, tracking_run_id string, experiment_id string, agent_name string NOT NULL,
    endpoint_name string, dataset_table string, dataset_version string, run_source string,
    triggered_by string, git_sha string, num_examples int, num_passed int, num_failed int,
    overall_pass_rate double, p50_latency_ms double, p90_latency_ms double, p99_latency_ms double,
    avg_cost_usd double, total_cost_usd double, total_input_tokens bigint, total_output_tokens bigint,
    total_tokens bigint, started_at timestamp NOT NULL, finished_at timestamp, status string, notes string,
    run_date date""",
    partition="run_date",
)
EVAL_RESULTS = TableSpec(
    "eval_results",
    """run_id string NOT NULL, agent_name string NOT NULL, example_id string NOT NULL, category string,
    trace_id string, request string, response string, expected_behavior string, latency_ms double,
    input_tokens bigint, output_tokens bigint, total_tokens bigint, token_usage_source string,
    estimated_cost_usd double, overall_pass boolean, created_at timestamp NOT NULL, run_date date""",
    partition="run_date",
    sort_by=("run_id",),
)
EVAL_SCORES_LONG = TableSpec(
    "eval_scores_long",
    """run_id string NOT NULL, agent_name string NOT NULL, example_id string NOT NULL, category string,
    scorer_name string NOT NULL, value string, numeric_value double, pass_fail string, rationale string,
    created_at timestamp NOT NULL, run_date date""",
    partition="run_date",
    sort_by=("run_id",),
)
QUARANTINE = TableSpec(
    "quarantine",
    """table_name string NOT NULL, row_key string NOT NULL, reason string, record string,
    dated timestamp NOT NULL, month date""",
    partition="month",
    dated_by="dated",
    monthly=True,
)
REJECTED_LINES = TableSpec("rejected_lines", f"{EVAL_SET_LINES.columns}, reason string")

HISTORY = (EVAL_RUNS, EVAL_RESULTS, EVAL_SCORES_LONG)

TABLES = {
    spec.name: spec
    for spec in (
        AGENT_CONFIGS,
        AGENT_REGISTRY,
        TOOL_DATA,
        EVAL_EXAMPLES,
        EVAL_SET_LINES,
        CONVERSATIONS,
        TRACKING_RUNS,
        TRACES,
        ENDPOINT_CALLS,
        JUDGE_REPLIES,
        ENDPOINT_REPLAYS,
        JUDGE_REPLAYS,
        GATE_LIMITS,
        *HISTORY,
        QUARANTINE,
        REJECTED_LINES,
    )
}
