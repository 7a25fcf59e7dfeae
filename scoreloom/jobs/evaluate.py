"""End-to-end evaluation: refresh the ground truth, score, aggregate, check quality gates and write the results."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import schemas
from scoreloom.jobs.eval_sets import load_lines
from scoreloom.jobs.history import History, describe_runs, with_history_ids
from scoreloom.names import DRY_RUN
from scoreloom.operators import calls, pairing, payloads
from scoreloom.operators.expectations import with_run_expectations
from scoreloom.operators.gates import DEFAULT_GATES, QualityGates, check_gates
from scoreloom.operators.predictors import Predictor, predict
from scoreloom.operators.results import result_rows
from scoreloom.operators.scorers import custom, judges, suite
from scoreloom.operators.scorers.judges import JudgeClient
from scoreloom.operators.sieve import KeyFilter
from scoreloom.operators.summary import summarise_runs
from scoreloom.operators.tool_data import parse_files
from scoreloom.session import checkpoint
from scoreloom.sources.endpoints import EndpointClient
from scoreloom.sources.files import SetFolder, file_set_id
from scoreloom.sources.replays import ReplayEndpointClient, ReplayJudgeClient
from scoreloom.sources.tables import Store

# Tables a live run logs to, in write order. The run row is written last, so a listed run is always complete.
_LIVE_LOGS = (schemas.ENDPOINT_CALLS, schemas.JUDGE_REPLIES, schemas.TRACKING_RUNS)
# A run's records never predate its start time, except for clock skew between machines.
_CLOCK_SKEW = timedelta(days=1)


@dataclass(frozen=True)
class Options:
    """Run filters and evaluation settings.

    `agent`, `run_source` and `since` filter the runs. With `set_files`, examples are read from each agent's
    JSON Lines set instead of the examples table. A positive `limit` caps the number of examples per set.
    `dry_run` and `tags` override the runs' own tags. Results are only stored if `history` is set.
    """

    agent: str | None = None
    run_source: str | None = None
    since: datetime | None = None
    set_files: SetFolder | None = None
    limit: int = 0
    dry_run: bool = False
    tags: Mapping[str, str] = field(default_factory=dict)
    gates: QualityGates = DEFAULT_GATES
    extra_scorers: Sequence[custom.Scorer] = ()
    history: Store | None = None

    @property
    def narrows_runs(self) -> bool:
        return (self.agent, self.run_source, self.since) != (None, None, None)

    @property
    def all_tags(self) -> dict[str, str]:
        return ({"run_type": DRY_RUN} if self.dry_run else {}) | dict(self.tags)

    @property
    def trial(self) -> str | None:
        """The tracking ID suffix for a limited or dry-run evaluation, or None for a regular one.

        An evaluation only replaces an earlier one of the same run with the same suffix.
        """
        is_dry_run = self.all_tags.get("run_type") == DRY_RUN
        return (
            "/".join(
                [DRY_RUN] * is_dry_run + [f"first_{self.limit}"] * (self.limit > 0)
            )
            or None
        )


@dataclass(frozen=True)
class LiveRunConfig:
    """Endpoint client, judge client and metadata for a live run.

    If `tracking` is set, the run is logged there along with its endpoint calls and judge replies.
    `started_at` defaults to the current time and determines which date's ground truth applies.
    """

    endpoints: EndpointClient | ReplayEndpointClient
    judges: JudgeClient | ReplayJudgeClient
    tracking: Store | None = None
    triggered_by: str | None = None
    git_sha: str | None = None
    started_at: datetime | None = None


@dataclass(frozen=True)
class Evaluation:
    """The output of an evaluation.

    `runs` holds `eval_runs` rows with their gate checks; `results` includes the tracking ID and `feedback`.
    """

    runs: DataFrame
    results: DataFrame

    def passed(self) -> bool:
        """Return whether every run passed all quality gates."""
        return self.runs.filter("NOT passed").isEmpty()

    def unanswered_runs(self) -> DataFrame:
        """Return runs with no answers, e.g. because the agent is down. They have no metrics, so they fail no gate."""
        return self.runs.filter("overall_pass_rate IS NULL")


def evaluate_traces(store: Store, options: Options = Options()) -> Evaluation:
    """Evaluate tracked runs using the answers recorded in their traces."""
    job = _Job(
        store, options, store.read("tracking_runs"), _load_examples(store, options)
    )
    return job.conclude(job.scored_traces(), options.trial)


def evaluate_calls(
    store: Store,
    options: Options = Options(),
    predictor: Predictor = calls.recorded_outputs,
) -> Evaluation:
    """Evaluate tracked runs using their logged endpoint responses or the outputs of a custom predictor."""
    job = _Job(
        store, options, store.read("tracking_runs"), _load_examples(store, options)
    )
    outputs = checkpoint(predict(job.relevant("endpoint_calls"), predictor))
    return job.conclude(
        job.scored_outputs(outputs, job.relevant("judge_replies")), options.trial
    )


def evaluate_live(
    store: Store, config: LiveRunConfig, options: Options = Options()
) -> Evaluation:
    """Start a new run for each agent on its latest set: call its endpoint, query the judges and evaluate."""
    log_tables = (
        [config.tracking.table(spec).prepare() for spec in _LIVE_LOGS]
        if config.tracking
        else []
    )
    examples = _load_examples(store, options)
    job = _Job(
        store, options, checkpoint(_create_runs(examples, config, options)), examples
    )
    requests = (
        pairing.deduplicate_examples(job.examples)
        .drop("agent_name")
        .join(job.runs, "set_id")
    )
    attempts = config.endpoints.call(requests, job.configs)

    job.runs = job.runs.withColumn("finished_at", F.lit(datetime.now(UTC)))
    outputs = checkpoint(calls.recorded_outputs(attempts))
    answers = _with_outputs(
        job.grounded_requests(outputs), outputs.filter("outcome = 'answered'")
    )
    replies = config.judges.ask(judges.judge_requests(answers))

    for table, df in zip(log_tables, (attempts, replies, job.runs)):
        table.append(df)
    # A live run is always a new run rather than a trial of an existing one, even with `limit` or `dry_run` set.
    return job.conclude(job.scored_outputs(outputs, replies), trial=None)


class _Job:
    """The selected runs and examples, and the steps shared by trace, call and live evaluation."""

    def __init__(
        self, store: Store, options: Options, runs: DataFrame, examples: DataFrame
    ):
        self.store, self.options = store, options
        self.history = History(options.history) if options.history else None
        self.configs = store.read("agent_configs")
        self.runs = _select_runs(runs, options)
        self._sieve = (
            KeyFilter(self.runs.select("run_id", "set_id"))
            if options.narrows_runs
            else None
        )
        if self._sieve:
            examples = self._sieve.sift(examples, "set_id")
        self.examples = pairing.limit_examples_per_set(examples, options.limit)
        self._last_ordinal = (
            self.examples.agg(F.max("ordinal")).first()[0] if options.limit else None
        )

    def relevant(self, table_name: str) -> DataFrame:
        """Read a log table, filtering out most rows outside the selected runs and examples before any shuffle."""
        table = self.store.table(table_name)
        since = self.options.since
        df = (
            table.read_from((since.astimezone(UTC) - _CLOCK_SKEW).date())
            if since
            else table.read()
        )
        if self.options.limit:
            df = df.filter(F.col("ordinal") <= self._last_ordinal)
        return self._sieve.sift(df, "run_id") if self._sieve else df

    def scored_traces(self) -> DataFrame:
        """Score the traces. All other tables are joined to the trace keys first; the payloads are joined last."""
        traces = self.relevant("traces")
        enriched = self._grounded(payloads.trace_keys(traces))
        context = suite.with_context(
            enriched, self.configs, self.relevant("judge_replies")
        )
        return self._scored(payloads.with_payloads(context, traces))

    def scored_outputs(self, outputs: DataFrame, replies: DataFrame) -> DataFrame:
        """Score predictor outputs. An unanswered request counts as an example of its run, but gets no feedback."""
        context = suite.with_context(
            self.grounded_requests(outputs), self.configs, replies
        )
        scored = self._scored(_with_outputs(context, outputs))
        return scored.withColumn(
            "feedback", F.expr("IF(outcome = 'answered', feedback, array())")
        )

    def grounded_requests(self, outputs: DataFrame) -> DataFrame:
        return self._grounded(outputs.select(*calls.REQUEST_KEY)).withColumn(
            "answer_agent", F.col("agent_name")
        )

    def _grounded(self, keys: DataFrame) -> DataFrame:
        joined = pairing.join_examples(keys, self.runs, self.examples)
        return with_run_expectations(
            joined, self.configs, parse_files(self.store.read("tool_data"))
        )

    def _scored(self, answers: DataFrame) -> DataFrame:
        return suite.with_feedback(
            answers, self.options.gates, self.options.extra_scorers
        )

    def conclude(self, scored: DataFrame, trial: str | None) -> Evaluation:
        """Checkpoint the results, aggregate them per run, check the gates and write to the history if configured."""
        options = self.options
        results = checkpoint(result_rows(scored))

        def summarise() -> DataFrame:
            summaries = with_history_ids(
                describe_runs(summarise_runs(results), self.runs, self.store), trial
            )
            if options.set_files:
                summaries = summaries.withColumn(
                    "dataset_table", F.lit(options.set_files.path)
                )
            return checkpoint(check_gates(summaries, options.gates))

        run_rows = (
            self.history.record(with_history_ids(results, trial), summarise)
            if self.history
            else summarise()
        )
        return Evaluation(run_rows, results)


def _create_runs(
    examples: DataFrame, config: LiveRunConfig, options: Options
) -> DataFrame:
    latest_sets = examples.groupBy("agent_name").agg(F.max("set_id").alias("set_id"))
    return latest_sets.withColumns(
        {
            "run_id": F.md5(F.concat(F.lit(uuid.uuid4().hex), "agent_name")),
            "run_source": F.lit(options.run_source or "local"),
            "triggered_by": F.lit(config.triggered_by).cast("string"),
            "git_sha": F.lit(config.git_sha).cast("string"),
            "dry_run": F.lit(options.dry_run),
            "tag_args": F.array().cast("array<string>"),
            "started_at": F.lit(config.started_at or datetime.now(UTC)),
        }
    )


def _select_runs(runs: DataFrame, options: Options) -> DataFrame:
    for column, filter_value in {
        "agent_name": options.agent,
        "run_source": options.run_source,
    }.items():
        if filter_value is not None:
            runs = runs.filter(F.col(column) == filter_value)
    if options.since is not None:
        runs = runs.filter(F.col("started_at") >= options.since)
    if options.set_files:
        runs = runs.withColumn("set_id", file_set_id())
    tag_overrides = F.lit([f"{key}={value}" for key, value in options.all_tags.items()])
    return runs.withColumn(
        "tag_args", F.concat(F.expr("coalesce(tag_args, array())"), tag_overrides)
    )


def _load_examples(store: Store, options: Options) -> DataFrame:
    if not options.set_files:
        return store.read("eval_examples")
    lines = load_lines(options.set_files.read_lines(options.agent), options.history)
    valid_lines = lines.filter("reason IS NULL").withColumnRenamed(
        "line_no", "record_id"
    )
    return valid_lines.select(
        "record_id", *pairing.EXAMPLE_KEY, "agent_name", "messages", "spec", "tags"
    )


def _with_outputs(requests: DataFrame, outputs: DataFrame) -> DataFrame:
    """Join predictor outputs to requests using the decoded trace schema, with nulls for the tracing-only columns."""
    decoded = outputs.selectExpr(
        "* EXCEPT (response)",
        "concat(run_id, '/', ordinal) AS trace_id",
        "response AS answer",
        "coalesce(response, '') AS scored_text",
        "latency_ms AS reported_latency_ms",
        "CAST(NULL AS double) AS execution_duration",
        f"CAST(NULL AS {schemas.TOKEN_USAGE}) AS token_usage",
        "CAST(NULL AS double) AS total_cost_usd",
        f"CAST(NULL AS {schemas.SPANS}) AS spans",
    )
    return requests.join(decoded, list(calls.REQUEST_KEY))
