"""Evaluate chat agents on recorded or live answers, and store and monitor run history."""

import argparse
import getpass
import logging
import pkgutil
import subprocess
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import schemas
from scoreloom.jobs import (
    cleanup,
    dashboard,
    eval_sets,
    evaluate,
    history,
    repair,
    setup,
)
from scoreloom.jobs.judging import judge_pending_requests
from scoreloom.models import latency, surrogate
from scoreloom.operators import feedback, tokens
from scoreloom.operators.gates import DEFAULT_GATES, QualityGates, check_gates
from scoreloom.operators.pacing import Limits
from scoreloom.operators.scorers.judges import JudgeClient
from scoreloom.operators.tool_data import parse_files, find_unreadable_files
from scoreloom.plans.catalog import PLANS
from scoreloom.plans.inputs import (
    read_replies_without_rationales,
    read_answers_with_expectations,
)
from scoreloom.session import build_session, checkpoint
from scoreloom.sources.endpoints import EndpointClient, HttpTransport
from scoreloom.sources.files import SetFolder, read_set_file, read_tool_files
from scoreloom.sources.tables import Store
from scoreloom.streaming import alerts, judging, throttling, traces
from scoreloom.streaming.runner import Pace

EXIT_GATE_VIOLATED = 1
EXIT_RUN_UNANSWERED = 3

STREAMS = {
    "scores": traces.score_traces,
    "logged-scores": traces.append_logged_scores,
    "run-gates": traces.watch_run_gates,
    "throttling": throttling.watch_throttling,
    "judge-replies": judging.match_judge_replies,
    "deviation-alerts": alerts.raise_deviation_alerts,
}
_GATED_STREAMS = ("scores", "run-gates")

Handler = Callable[[Store, argparse.Namespace], int | None]

_IMPORT_ARG_OPTIONS = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    return args.handler(Store(build_session(args.master), args.store), args) or 0


def _setup(store: Store, args: argparse.Namespace) -> None:
    """Create the registry and history tables if they do not exist."""
    setup.create_tables(store)
    if args.copy_from:
        setup.import_tables(store, Store(store.spark, args.copy_from))
    if args.namespace:
        setup.register_tables(store, args.namespace)


def _set_gates(store: Store, args: argparse.Namespace) -> None:
    """Save the quality gate thresholds that other commands use unless overridden."""
    gates = _resolve_gates(store, args)
    setup.store_gates(_history_store(store, args), gates)
    print(gates)


def _load(store: Store, args: argparse.Namespace) -> None:
    """Append Parquet or JSONL data to a table, creating the table if needed."""
    table = store.table(args.table).prepare()
    reader = store.spark.read.schema(table.spec.columns).option("mode", "FAILFAST")
    table.append(reader.load(args.source, format=args.format))


def _load_tools(store: Store, args: argparse.Namespace) -> None:
    """Upsert the agents' JSON tool data files and list any that are unreadable."""
    table = store.table(schemas.TOOL_DATA).prepare()
    table.upsert(read_tool_files(store.spark, args.source, args.prefix), ["data_file"])
    _show(find_unreadable_files(parse_files(table.read())), args)


def _register(store: Store, args: argparse.Namespace) -> None:
    """Upsert all configured agents into the registry and show the result."""
    registry_df = setup.upsert_registry(
        _history_store(store, args), store.read("agent_configs"), args.owner, args.now
    )
    _show(registry_df.orderBy("position"), args)


def _build_set(store: Store, args: argparse.Namespace) -> None:
    """Write tool-coverage evaluation sets as JSONL."""
    _show(
        eval_sets.build_sets(
            store, SetFolder(store.spark, args.out), args.as_of, args.agent
        ),
        args,
    )


def _check_set(store: Store, args: argparse.Namespace) -> None:
    """Validate a JSONL evaluation set, quarantine invalid lines and show its current ground truth."""
    lines_df = read_set_file(store.spark, args.file, args.agent, args.set_id)
    _show(
        eval_sets.load_sets(
            lines_df, store, args.as_of, _history_store(store, args)
        ).orderBy("line_no"),
        args,
    )


def _merge_set(store: Store, args: argparse.Namespace) -> None:
    """Merge a JSONL evaluation set into the evaluation set table."""
    merged_df = eval_sets.merge_sets(
        store, read_set_file(store.spark, args.file, args.agent, args.set_id)
    )
    _show(merged_df.groupBy("action").count(), args)


def _judge(store: Store, args: argparse.Namespace) -> None:
    """Call a judge model to backfill missing verdicts for recorded traces."""
    replies_df = judge_pending_requests(
        read_answers_with_expectations(store),
        store,
        JudgeClient(args.model, _limits_from_args(args)),
    )
    _show(
        replies_df.groupBy("judge", "verdict").count().orderBy("judge", "verdict"), args
    )


def _evaluate(store: Store, args: argparse.Namespace) -> int:
    """Score runs with the scorer suite. If a run violates a gate, exit non-zero after any writes complete."""
    options = evaluate.Options(
        agent=args.agent,
        run_source=args.run_source,
        since=args.since,
        set_files=SetFolder(store.spark, args.set_files) if args.set_files else None,
        limit=args.limit,
        dry_run=args.dry_run,
        tags=dict(args.tag),
        gates=_resolve_gates(store, args),
        extra_scorers=args.scorer,
        history=_history_store(store, args) if args.sync else None,
    )
    if args.answers == "live":
        if args.judge is None:
            raise SystemExit("A live evaluation needs --judge.")
        limits = _limits_from_args(args)
        live_config = evaluate.LiveRunConfig(
            EndpointClient(
                HttpTransport(args.token_variable), limits, args.url_template
            ),
            JudgeClient(
                args.judge,
                replace(limits, requests_per_second=args.judge_requests_per_second),
            ),
            tracking=store if args.record else None,
            triggered_by=args.triggered_by or _current_user(),
            git_sha=args.git_sha or _current_revision(),
        )
        evaluation = evaluate.evaluate_live(store, live_config, options)
    elif args.answers == "calls":
        evaluation = evaluate.evaluate_calls(store, options)
    else:
        evaluation = evaluate.evaluate_traces(store, options)
    if evaluation.runs.filter("overall_pass_rate IS NOT NULL").isEmpty():
        raise SystemExit(
            "No run in the selection has any answer, so the gates say nothing."
        )
    _show(
        feedback.scorer_means(feedback.explode_feedback(evaluation.results)).orderBy(
            "run_id", "scorer_name"
        ),
        args,
    )
    exit_code = _report_gates(evaluation.runs, args)
    unanswered_df = evaluation.unanswered_runs()
    if n_unanswered := unanswered_df.count():
        print(f"{n_unanswered} run(s) got no answer at all:")
        _show(
            unanswered_df.select("run_id", "agent_name", "num_examples").orderBy(
                "agent_name", "run_id"
            ),
            args,
        )
    return exit_code or (
        EXIT_RUN_UNANSWERED if n_unanswered and args.require_answers else 0
    )


def _gates(store: Store, args: argparse.Namespace) -> int:
    """Check stored runs against the quality gates and exit non-zero on any violation."""
    runs_df = _history_store(store, args).read("eval_runs")
    if args.agent is not None:
        runs_df = runs_df.filter(F.col("agent_name") == args.agent)
    if args.since is not None:
        runs_df = runs_df.filter(F.col("started_at") >= args.since)
    return _report_gates(check_gates(runs_df, _resolve_gates(store, args)), args)


def _sync(store: Store, args: argparse.Namespace) -> None:
    """Append unsynced tracking runs to the history, along with the feedback logged on their traces."""
    synced_df = history.sync_runs(store, history.History(_history_store(store, args)))
    _show(
        synced_df.select("run_id", "tracking_run_id", "agent_name", "num_examples"),
        args,
    )


def _resume(store: Store, args: argparse.Namespace) -> None:
    """Resume syncs that were interrupted after writing their run row."""
    resumed_df = history.resume_syncs(
        store, history.History(_history_store(store, args))
    )
    _show(
        resumed_df.select("run_id", "tracking_run_id", "status", "num_examples"), args
    )


def _cleanup(store: Store, args: argparse.Namespace) -> None:
    """Preview the runs to delete, or delete them with --yes."""
    scope = cleanup.Scope(args.agent, args.dry_runs_only, args.run_source)
    history_store = _history_store(store, args)
    matched_df = scope.tracking_runs(store.read("tracking_runs")).orderBy(
        "agent_name", "started_at", "run_id"
    )
    if args.out:
        matched_df.write.parquet(args.out)
    else:
        for run in matched_df.toLocalIterator():
            print(*run, sep="\t")
    _show(scope.counts(store, history_store).orderBy("agent_name"), args)
    cleanup.clean_up(
        store,
        scope,
        traces=args.with_traces,
        history=history_store if args.with_history else None,
        confirmed=args.yes,
    )
    print("Deleted." if args.yes else "Nothing was deleted; confirm with --yes.")


def _list_superseded(store: Store, args: argparse.Namespace) -> None:
    """List the directories of overwritten or deleted rows that can be purged, one per line."""
    for folder in store.superseded(timedelta(days=args.retention_days)):
        print(folder)


def _repair(store: Store, args: argparse.Namespace) -> None:
    """Preview repairs to duplicate, orphaned and partially written history rows, or apply them with --yes."""
    report_df = repair.repair_history(_history_store(store, args), confirmed=args.yes)
    _write_or_show(
        report_df.orderBy(F.desc(F.expr("n_dropped + n_quarantined")), "run_id"), args
    )
    print("Repaired." if args.yes else "Nothing was changed; confirm with --yes.")


def _dashboard(store: Store, args: argparse.Namespace) -> None:
    """Refresh the six dashboard datasets."""
    _show(dashboard.refresh(_history_store(store, args), args.out), args)


def _stream(store: Store, args: argparse.Namespace) -> None:
    """Run a streaming job. Restarting with the same --out resumes from its checkpoint."""
    stream_config = Pace(args.interval, args.files_per_batch)
    gate_kwargs = (
        {"gates": _resolve_gates(store, args)} if args.job in _GATED_STREAMS else {}
    )
    STREAMS[args.job](
        store, Store(store.spark, args.out), stream_config, **gate_kwargs
    ).awaitTermination()


def _train(store: Store, args: argparse.Namespace) -> None:
    """Train a model on all recorded data and save it to a new path."""
    if args.kind == "latency":
        model = latency.train(
            checkpoint(
                latency.filter_valid_latencies(
                    _history_store(store, args).read("eval_results")
                )
            )
        )
    else:
        model = surrogate.train(
            checkpoint(
                surrogate.build_labelled_terms(
                    read_answers_with_expectations(store),
                    read_replies_without_rationales(store),
                )
            )
        )
    model.save(args.model)


def _predict(store: Store, args: argparse.Namespace) -> None:
    """Apply a saved model to the recorded data."""
    if args.kind == "latency":
        latencies_df = latency.filter_valid_latencies(
            _history_store(store, args).read("eval_results")
        )
        _write_or_show(latency.predict(latency.load(args.model), latencies_df), args)
    else:
        features_df = surrogate.with_feature_terms(
            read_answers_with_expectations(store)
        ).select("trace_id", "signs")
        _write_or_show(
            surrogate.predict(surrogate.load(args.model), features_df).drop("signs"),
            args,
        )


def _count_tokens(store: Store, args: argparse.Namespace) -> None:
    """Count tokens for logged calls whose endpoint reported no usage."""
    if args.vocabulary:
        counter = tokens.vocabulary_counter(args.vocabulary.read_text(encoding="utf-8"))
    else:
        counter = tokens.encoding_counter(args.encoding)
    _write_or_show(
        tokens.count_unreported_tokens(store.read("endpoint_calls"), counter), args
    )


def _sql(store: Store, args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the tables."""
    store.register_views()
    if args.history:
        _history_store(store, args).register_views()
    _write_or_show(store.spark.sql(args.query), args)


def _report(store: Store, args: argparse.Namespace) -> None:
    """Run a named plan."""
    _write_or_show(PLANS[args.name](store.spark, store.folder), args)


def _history_store(store: Store, args: argparse.Namespace) -> Store:
    return Store(store.spark, args.history) if args.history else store


def _resolve_gates(store: Store, args: argparse.Namespace) -> QualityGates:
    overrides = {
        name: threshold
        for name in asdict(DEFAULT_GATES)
        if (threshold := getattr(args, name)) is not None
    }
    return replace(setup.stored_gates(_history_store(store, args)), **overrides)


def _limits_from_args(args: argparse.Namespace) -> Limits:
    return Limits(
        args.requests_per_second, args.tasks_per_endpoint, args.calls_in_flight
    )


def _current_user() -> str | None:
    try:
        return getpass.getuser()
    except (KeyError, OSError):
        return None


def _current_revision() -> str | None:
    """Return the short SHA of the working directory's git HEAD, or None if unavailable."""
    try:
        command = ["git", "rev-parse", "--short", "HEAD"]
        return subprocess.check_output(
            command, stderr=subprocess.DEVNULL, text=True
        ).strip()
    except (OSError, subprocess.CalledProcessError):
        return None


def _report_gates(gate_results_df: DataFrame, args: argparse.Namespace) -> int:
    metric_cols = (
        "num_examples",
        "overall_pass_rate",
        "p90_latency_ms",
        "avg_cost_usd",
    )
    _show(
        gate_results_df.orderBy("passed", F.desc("started_at")).select(
            "run_id", "agent_name", *metric_cols, "message"
        ),
        args,
    )
    return 0 if gate_results_df.filter("NOT passed").isEmpty() else EXIT_GATE_VIOLATED


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.show, truncate=120)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        _show(df, args)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_tag(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("scoreloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    now = datetime.now(UTC)

    def add_command(name: str, handler: Handler) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        sub.add_argument("--store", required=True, help="folder of the tables")
        sub.add_argument(
            "--history",
            help="folder of the registry and history tables, if not the store",
        )
        sub.add_argument(
            "--master",
            help="Spark master, such as 'local[*]'; by default spark-submit's",
        )
        sub.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows to print of each listing",
        )
        return sub

    sub = add_command("setup", _setup)
    sub.add_argument(
        "--copy-from", metavar="FOLDER", help="also copy the tables in this folder"
    )
    sub.add_argument(
        "--namespace",
        help="also name the tables in this namespace of the session's catalog",
    )
    _add_gate_args(add_command("set-gates", _set_gates))

    sub = add_command("load", _load)
    sub.add_argument("table", choices=schemas.TABLES)
    sub.add_argument("source", help="file or folder to load")
    sub.add_argument("--format", choices=["parquet", "json"], default="parquet")

    sub = add_command("load-tools", _load_tools)
    sub.add_argument("source", help="folder of JSON files")
    sub.add_argument(
        "--prefix",
        default="",
        help="what the agents' settings put before the file names",
    )

    sub = add_command("register", _register)
    sub.add_argument("--owner", default="unknown")
    sub.add_argument(
        "--now",
        type=_parse_timestamp,
        default=now,
        help="time of the registration, UTC unless stated",
    )

    sub = add_command("build-set", _build_set)
    sub.add_argument("--out", required=True, help="folder for the set files")
    sub.add_argument("--agent", help="by default all agents")
    sub.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=now.date(),
        help="day of the ground truth",
    )

    sub = _add_set_file_args(add_command("check-set", _check_set))
    sub.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=now.date(),
        help="day of the ground truth",
    )
    _add_set_file_args(add_command("merge-set", _merge_set))

    sub = _add_limit_args(add_command("judge", _judge))
    sub.add_argument(
        "model",
        help="function from a prompt to a verdict and a rationale",
        **_IMPORT_ARG_OPTIONS,
    )

    _add_gate_args(
        _add_limit_args(_add_evaluation_args(add_command("evaluate", _evaluate)))
    )

    sub = _add_gate_args(add_command("gates", _gates))
    sub.add_argument("--agent", help="by default all agents")
    sub.add_argument(
        "--since",
        type=_parse_timestamp,
        help="check only runs that started from this time on",
    )

    add_command("sync", _sync)
    add_command("resume", _resume)

    sub = add_command("cleanup", _cleanup)
    sub.add_argument("--agent", help="by default all agents")
    sub.add_argument(
        "--run-source", choices=["local", "hosted"], help="by default both"
    )
    sub.add_argument(
        "--out",
        help="new folder for the list of matched runs; by default all of them are printed",
    )
    scope_group = sub.add_mutually_exclusive_group(required=True)
    scope_group.add_argument(
        "--dry-runs-only", action="store_true", help="delete dry runs"
    )
    scope_group.add_argument(
        "--all", action="store_true", help="delete every run of the agent or run source"
    )
    sub.add_argument(
        "--with-traces", action="store_true", help="also delete their traces"
    )
    sub.add_argument(
        "--with-history", action="store_true", help="also delete them from the history"
    )
    sub.add_argument("--yes", action="store_true", help="really delete")

    add_command("superseded", _list_superseded).add_argument(
        "--retention-days", type=float, default=7, help="spare newer ones"
    )
    _add_output_args(add_command("repair", _repair)).add_argument(
        "--yes", action="store_true", help="really repair"
    )

    add_command("dashboard", _dashboard).add_argument(
        "--out", required=True, help="folder for the datasets"
    )

    sub = _add_gate_args(add_command("stream", _stream))
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument(
        "--out", required=True, help="folder for the job's tables and progress"
    )
    sub.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    sub.add_argument("--files-per-batch", type=int)

    _add_model_args(add_command("train", _train))
    _add_model_args(_add_output_args(add_command("predict", _predict)))

    tokenizer_group = _add_output_args(
        add_command("count-tokens", _count_tokens)
    ).add_mutually_exclusive_group(required=True)
    tokenizer_group.add_argument(
        "--vocabulary", type=Path, help="the model's tokenizer.json"
    )
    tokenizer_group.add_argument(
        "--encoding", help="name of a tiktoken encoding, such as cl100k_base"
    )

    _add_output_args(add_command("sql", _sql)).add_argument("query")

    sub = _add_output_args(add_command("report", _report))
    sub.add_argument(
        "name", choices=sorted(PLANS), metavar="PLAN", help="one of: %(choices)s"
    )
    return parser


def _add_output_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument(
        "--out", help="new folder for the result as Parquet; by default it is printed"
    )
    return sub


def _add_set_file_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument("file", help="JSON-lines file")
    sub.add_argument("--agent", required=True)
    sub.add_argument("--set-id", type=int, required=True)
    return sub


def _add_model_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument("kind", choices=["latency", "judge-surrogate"])
    sub.add_argument("--model", required=True, help="path of the model")
    return sub


def _add_gate_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    gates_group = sub.add_argument_group(
        "quality gates", "by default those stored with set-gates"
    )
    for name, threshold in asdict(DEFAULT_GATES).items():
        gates_group.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            help=f"{threshold:g} if none is stored",
        )
    return sub


def _add_limit_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    limits_group = sub.add_argument_group("limits for each endpoint")
    limits_group.add_argument(
        "--requests-per-second", type=float, default=Limits.requests_per_second
    )
    limits_group.add_argument(
        "--tasks-per-endpoint", type=int, default=Limits.tasks_per_endpoint
    )
    limits_group.add_argument(
        "--calls-in-flight",
        type=int,
        default=Limits.calls_in_flight,
        help="for each task",
    )
    return sub


def _add_evaluation_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument(
        "--answers",
        choices=["traces", "calls", "live"],
        default="traces",
        help="where answers come from",
    )
    sub.add_argument("--agent", help="by default all agents")
    sub.add_argument(
        "--run-source", choices=["local", "hosted"], help="by default both"
    )
    sub.add_argument(
        "--since",
        type=_parse_timestamp,
        help="evaluate only runs that started from this time on",
    )
    sub.add_argument(
        "--set-files",
        metavar="FOLDER",
        help="take the examples from built set files, not the set table",
    )
    sub.add_argument(
        "--limit", type=int, default=0, help="examples per set; 0 keeps all"
    )
    sub.add_argument(
        "--dry-run",
        action="store_true",
        help="mark the runs so that a clean-up finds them",
    )
    sub.add_argument(
        "--tag", type=_parse_tag, action="append", default=[], metavar="KEY=VALUE"
    )
    sub.add_argument(
        "--scorer",
        action="append",
        default=[],
        help="an extra scorer",
        **_IMPORT_ARG_OPTIONS,
    )
    sub.add_argument(
        "--sync", action="store_true", help="store the runs in the history"
    )
    sub.add_argument(
        "--require-answers",
        action="store_true",
        help="also fail if some run got no answer at all",
    )
    live_group = sub.add_argument_group("live answers")
    live_group.add_argument(
        "--judge",
        help="function from a prompt to a verdict and a rationale",
        **_IMPORT_ARG_OPTIONS,
    )
    live_group.add_argument(
        "--token-variable", help="executor environment variable with the bearer token"
    )
    live_group.add_argument(
        "--url-template",
        help="address of agents without one, containing {endpoint_name}",
    )
    live_group.add_argument(
        "--judge-requests-per-second", type=float, default=Limits.requests_per_second
    )
    live_group.add_argument(
        "--record",
        action="store_true",
        help="log the run, its calls and its verdicts in the store",
    )
    live_group.add_argument("--triggered-by", help="by default the current user")
    live_group.add_argument(
        "--git-sha", help="by default the commit of the working directory"
    )
    return sub
