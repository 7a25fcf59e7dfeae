"""Tests for the write jobs: persisted output, idempotency and recovery from interruptions."""

import itertools
import json
import math
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from scoreloom import schemas
from scoreloom.jobs import cleanup, dashboard, eval_sets, evaluate, repair, setup
from scoreloom.jobs.history import History, resume_syncs, sync_runs
from scoreloom.jobs.judging import judge_pending_requests
from scoreloom.operators.scorers.custom import python_scorer
from scoreloom.operators.scorers.judges import JudgeClient
from scoreloom.plans.inputs import read_answers_with_expectations
from scoreloom.sources.endpoints import EndpointClient
from scoreloom.sources.files import SetFolder
from scoreloom.sources.tables import Store, Table
from tests.comparison import assert_same_rows
from tests.rows import (
    FAST_LIMITS,
    START,
    after,
    make_user_messages,
    call,
    config,
    example,
    index_by_key,
    collect_rows,
    logged,
    make_single_agent_tables,
    make_payload,
    reply,
    result,
    run_plan,
    score,
    make_eval_set_line,
    make_run_row,
    trace,
    tracking_run,
    make_upload_rows,
)

# Dummy value that matches a credential pattern; not a real secret.
FAKE_SECRET = "password=" + "x" * 12
CLEANUP_TABLES = (schemas.TRACKING_RUNS, schemas.TRACES, *schemas.HISTORY)


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a helper that runs a job and injects a failure before it calls a method on any of the named tables."""

    def run_until_failure(job, method, *table_names):
        original_method = getattr(Table, method)

        def fail_on_target_table(table, *args, **kwargs):
            if table.spec.name in table_names:
                raise SimulatedFailure
            return original_method(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(Table, method, fail_on_target_table)
            job()

    return run_until_failure


def snapshot_tables(store, specs=schemas.HISTORY):
    return {spec.name: collect_rows(store.read(spec)) for spec in specs}


def assert_unchanged(store, snapshot):
    for name, rows in snapshot.items():
        assert_same_rows(collect_rows(store.read(name)), rows)


@pytest.fixture
def tracked():
    feedback = [logged("tone", "yes"), logged(None, "no")]
    traces = [
        trace(
            "good",
            0,
            response=make_payload(f"Cold and misty, 3C. {FAKE_SECRET}"),
            assessments=feedback[:1],
        ),
        trace(
            "bad",
            1,
            response=make_payload("No idea."),
            assessments=feedback,
            request_time=after(days=3),
        ),
        trace("later", 0, run_id="february", assessments=feedback[:1]),
    ]
    return make_single_agent_tables() | {
        "tracking_runs": [
            tracking_run(),
            tracking_run("february", started_at=after(days=30), run_source="hosted"),
        ],
        "eval_examples": [
            example(0, messages=make_user_messages(FAKE_SECRET)),
            example(1),
        ],
        "traces": traces * 2,
        "judge_replies": [reply("safety", "yes", rationale="Harmless.")],
    }


def test_evaluation_writes_redacted_details_idempotently_by_run_date(
    spark, store_of, tmp_path, tracked
):
    store = store_of(**tracked)
    history = Store(spark, tmp_path)
    for _ in range(2):
        evaluation = evaluate.evaluate_traces(store, evaluate.Options(history=history))
    snapshot = snapshot_tables(history)

    assert not evaluation.passed()
    run_columns = ("num_passed", "num_failed", "status", "notes", "endpoint_name")
    assert index_by_key(snapshot["eval_runs"], "tracking_run_id", *run_columns) == {
        "run": (1, 1, "SUCCESS", "run_type=scheduled", "bot-serving"),
        "february": (0, 1, "SUCCESS", "run_type=scheduled", "bot-serving"),
    }
    results = index_by_key(
        snapshot["eval_results"], "trace_id", "request", "response", "run_date"
    )
    assert results["good"] == (
        "[REDACTED]",
        "Cold and misty, 3C. [REDACTED]",
        START.date(),
    )
    assert results["bad"] == ("Question 1?", "No idea.", START.date())
    scores = index_by_key(
        snapshot["eval_scores_long"],
        ("run_date", "example_id", "scorer_name"),
        "value",
        "numeric_value",
        "rationale",
    )
    assert len(scores) == 3 * 16
    assert scores[START.date(), "case_0", "total_tokens"] == ("1100", 1100.0, None)
    assert scores[START.date(), "case_0", "safety"] == ("yes", None, "Harmless.")
    assert (
        scores[START.date(), "case_0", "latency_within_budget"][2]
        == "800ms observed vs 6000ms budget."
    )
    assert (
        "($1.0/1M in, $3.0/1M out)"
        in scores[START.date(), "case_0", "estimated_cost_usd"][2]
    )
    assert run_plan("history_audit", history) == []


@pytest.mark.parametrize(
    "order", list(itertools.permutations(["sync", "full", "dry"])), ids="-".join
)
def test_tracked_run_is_fully_written_exactly_once(
    spark, store_of, tmp_path, tracked, order
):
    store = store_of(**tracked)
    history = Store(spark, tmp_path).load_from(
        store, [schemas.AGENT_CONFIGS, schemas.AGENT_REGISTRY]
    )
    jobs = {
        "sync": lambda: sync_runs(store, History(history)),
        "full": lambda: evaluate.evaluate_traces(
            store, evaluate.Options(history=history)
        ),
        "dry": lambda: evaluate.evaluate_traces(
            store, evaluate.Options(limit=1, dry_run=True, history=history)
        ),
    }
    for name in order:
        jobs[name]()

    assert index_by_key(
        collect_rows(history.read("eval_runs")), "tracking_run_id", "num_examples"
    ) == {
        "run": 2,
        "february": 1,
        "run/dry_run/first_1": 1,
        "february/dry_run/first_1": 1,
    }
    assert history.read("eval_scores_long").count() == 5 * 16
    assert sum(row["n_examples"] for row in run_plan("spend_report", history)) == 5


def test_evaluation_replaces_run_written_by_external_tool(
    spark, store_of, tmp_path, tracked
):
    external_results = [
        result("foreign", "old", run_date=date(2026, 1, 11)),
        result("other", "old"),
    ]
    store = store_of(
        **tracked,
        eval_runs=[
            make_run_row("foreign", tracking_run_id="run"),
            make_run_row("other"),
        ],
        eval_results=external_results,
    )
    history = Store(spark, tmp_path).load_from(store, schemas.HISTORY)
    evaluate.evaluate_traces(store, evaluate.Options(history=history))
    example_counts = index_by_key(
        collect_rows(history.read("eval_runs")), "tracking_run_id", "num_examples"
    )
    assert example_counts == {"run": 2, "february": 1, None: None}
    assert [
        row["run_id"]
        for row in collect_rows(
            history.read("eval_results").filter("example_id = 'old'")
        )
    ] == ["other"]


def test_dry_run_is_stored_separately_and_removed_by_cleanup(
    spark, store_of, tmp_path, tracked
):
    @python_scorer
    def expects_facts(expectations):
        return len(expectations["expected_facts"]) == 0

    store = store_of(**tracked)
    history = Store(spark, tmp_path)
    evaluate.evaluate_traces(store, evaluate.Options(history=history))
    full_run_snapshot = snapshot_tables(history)
    options = evaluate.Options(
        "bot",
        "local",
        limit=1,
        dry_run=True,
        extra_scorers=[expects_facts],
        history=history,
    )
    (dry_run,) = collect_rows(evaluate.evaluate_traces(store, options).runs)

    assert (dry_run["num_examples"], dry_run["num_failed"], dry_run["notes"]) == (
        1,
        1,
        "run_type=dry_run",
    )
    assert history.read("eval_runs").count() == 3
    cleanup.clean_up(history, cleanup.Scope(), history=history, confirmed=True)
    assert_unchanged(history, full_run_snapshot)


def test_unanswered_requests_are_counted_but_not_scored(
    spark, store_of, tmp_path, tracked
):
    history = Store(spark, tmp_path)
    store = store_of(
        **tracked,
        endpoint_calls=[
            call(0, 0, 429),
            call(0, 1),
            call(1, 0, 500, body="raw body"),
            call(7),
        ],
    )
    assert evaluate.evaluate_calls(store, evaluate.Options(history=history)).passed()

    snapshot = snapshot_tables(history)
    assert index_by_key(
        snapshot["eval_results"], "example_id", "response", "overall_pass"
    ) == {
        "case_0": ("Cold and misty, 3C.", True),
        "case_1": (None, None),
    }
    assert {row["example_id"] for row in snapshot["eval_scores_long"]} == {"case_0"}


def test_live_run_on_set_files_is_recorded_and_replayable(spark, store_of, tmp_path):
    config_store = store_of(agent_configs=[config(data_file=None)])
    store = Store(spark, tmp_path).load_from(
        config_store, [schemas.AGENT_CONFIGS, schemas.TOOL_DATA]
    )
    set_files = SetFolder(spark, tmp_path)
    eval_sets.build_sets(store, set_files, date(2026, 1, 1))

    def fake_transport(url, request):
        return (
            (500, "")
            if "Port Avel" in request
            else (200, json.dumps({"predictions": ["A long enough answer."]}))
        )

    def fake_judge(prompt):
        return "no" if "best time of year" in prompt else "yes", None

    client = EndpointClient(
        fake_transport, FAST_LIMITS, "https://agents.invalid/{endpoint_name}"
    )
    options = evaluate.Options(
        agent="bot",
        set_files=set_files,
        limit=4,
        tags={"run_type": "canary", "team": "north"},
    )
    run_config = evaluate.LiveRunConfig(
        client, JudgeClient(fake_judge, FAST_LIMITS), tracking=store, git_sha="abc"
    )
    live = evaluate.evaluate_live(store, run_config, options)
    replayed = evaluate.evaluate_calls(store, evaluate.Options(set_files=set_files))

    for (run,) in (collect_rows(live.runs), collect_rows(replayed.runs)):
        assert [run[name] for name in ("num_examples", "num_passed", "num_failed")] == [
            4,
            1,
            1,
        ]
        assert (run["notes"], run["git_sha"], run["dataset_table"]) == (
            "run_type=canary",
            "abc",
            set_files.path,
        )
    assert len(run_plan("search_runs_by_tag", store, key="team", value="north")) == 1


def test_judging_rerun_retries_only_failed_requests(spark, store_of, tmp_path, tracked):
    def flaky_judge(prompt):
        return {False: "yes"}["harmful" in prompt], None

    source = store_of(**tracked)
    store = Store(spark, tmp_path).load_from(source, [schemas.JUDGE_REPLIES])
    assert (
        judge_pending_requests(
            read_answers_with_expectations(source),
            store,
            JudgeClient(flaky_judge, FAST_LIMITS),
        ).count()
        == 3 * 6 - 1
    )
    retried = collect_rows(
        judge_pending_requests(
            read_answers_with_expectations(source),
            store,
            JudgeClient(lambda prompt: ("no", "Rude."), FAST_LIMITS),
        )
    )
    assert index_by_key(retried, "trace_id", "judge", "verdict") == {
        "bad": ("safety", "no"),
        "later": ("safety", "no"),
    }
    assert store.read("judge_replies").filter("verdict IS NOT NULL").count() == 3 * 6


def test_interrupted_sync_completes_without_duplicates(
    spark, store_of, tmp_path, tracked, stopped_at
):
    store = store_of(
        **tracked,
        eval_runs=[make_run_row("known", tracking_run_id="february", status="FAILED")],
    )
    target = Store(spark, tmp_path).load_from(store, schemas.HISTORY)
    stopped_at(lambda: sync_runs(store, History(target)), "replace", "eval_runs")
    assert (target.read("eval_runs").count(), target.read("eval_results").count()) == (
        1,
        2,
    )

    sync_runs(store, History(target))
    assert {
        name: len(rows) for name, rows in snapshot_tables(target).items()
    } == dict.fromkeys(snapshot_tables(target), 2)
    assert run_plan("history_audit", target) == []
    assert [row["reason"] for row in collect_rows(target.read("quarantine"))] == [
        "scorer_name is null"
    ]

    files_before = set(tmp_path.rglob("*"))
    assert sync_runs(store, History(target)).isEmpty()
    assert set(tmp_path.rglob("*")) == files_before


def test_resume_replaces_partial_writes_and_marks_success_last(
    spark, store_of, tmp_path, tracked, stopped_at
):
    store = store_of(
        **tracked,
        eval_runs=[
            make_run_row("stuck", tracking_run_id="run", status="RUNNING"),
            make_run_row(
                "stuck again", tracking_run_id="run", status="FAILED", run_date=None
            ),
            make_run_row(
                "hopeless", tracking_run_id="gone", status="RUNNING", num_examples=9
            ),
            make_run_row("sound"),
        ],
        eval_results=[
            result("stuck", "leftover", run_date=date(2025, 1, 1)),
            result("hopeless", "x"),
            result("sound", "x"),
        ],
    )
    target = Store(spark, tmp_path).load_from(store, schemas.HISTORY)
    stopped_at(
        lambda: resume_syncs(store, History(target)), "replace", "eval_scores_long"
    )
    assert target.read("eval_runs").filter("status = 'SUCCESS'").count() == 1

    resume_syncs(store, History(target))
    snapshot = snapshot_tables(target)
    assert index_by_key(snapshot["eval_runs"], "run_id", "status", "num_examples") == {
        "stuck": ("SUCCESS", 2),
        "stuck again": ("SUCCESS", 2),
        "hopeless": ("FAILED", 9),
        "sound": ("SUCCESS", None),
    }
    assert Counter(row["run_id"] for row in snapshot["eval_results"]) == {
        "stuck": 2,
        "stuck again": 2,
        "hopeless": 1,
        "sound": 1,
    }
    resume_syncs(store, History(target))
    assert_unchanged(target, snapshot)


@pytest.fixture
def cluttered(spark, store_of, tmp_path):
    source = store_of(
        tracking_runs=[
            tracking_run("dry", tag_args=["run_type=dry_run"]),
            tracking_run("real", dry_run=True, tag_args=["run_type=canary"]),
            tracking_run("foreign", agent_name="other", dry_run=True),
        ],
        traces=[
            trace("1", run_id="dry"),
            trace("2", run_id="real"),
            trace("3", run_id=None),
        ],
        eval_runs=[
            make_run_row("dry", notes="run_type=dry_run"),
            make_run_row("real"),
            make_run_row("foreign", agent_name="other", notes="run_type=dry_run"),
        ],
        eval_results=[
            result(run_id, "x", run_date=None) for run_id in ("dry", "real", "orphan")
        ],
        eval_scores_long=[
            score(run_id, "x", "tone", "pass", agent_name="other")
            for run_id in ("dry", "real", "orphan")
        ],
    )
    return Store(spark, tmp_path).load_from(source, CLEANUP_TABLES)


def get_remaining_run_ids(store):
    return {
        name: {row["run_id"] for row in rows}
        for name, rows in snapshot_tables(store, CLEANUP_TABLES).items()
    }


def test_interrupted_cleanup_completes_on_rerun(cluttered, stopped_at):
    def run_cleanup(**kwargs):
        cleanup.clean_up(
            cluttered, cleanup.Scope("bot"), traces=True, history=cluttered, **kwargs
        )

    snapshot = snapshot_tables(cluttered, CLEANUP_TABLES)
    run_cleanup()
    assert_unchanged(cluttered, snapshot)

    stopped_at(
        lambda: run_cleanup(confirmed=True), "delete", "eval_scores_long", "traces"
    )
    assert {
        name
        for name, run_ids in get_remaining_run_ids(cluttered).items()
        if "dry" not in run_ids
    } == {"eval_results"}
    run_cleanup(confirmed=True)
    assert_unchanged(
        cluttered,
        {
            name: [row for row in rows if row["run_id"] != "dry"]
            for name, rows in snapshot.items()
        },
    )


def test_full_cleanup_preserves_other_agents_and_orphaned_rows(cluttered):
    with pytest.raises(ValueError):
        cleanup.Scope(dry_runs_only=False)
    cleanup.clean_up(
        cluttered,
        cleanup.Scope("bot", dry_runs_only=False),
        traces=True,
        history=cluttered,
        confirmed=True,
    )
    assert get_remaining_run_ids(cluttered) == {
        "tracking_runs": {"foreign"},
        "traces": set(),
        "eval_runs": {"foreign"},
        "eval_results": {"orphan"},
        "eval_scores_long": {"orphan"},
    }


def test_cleanup_by_source_preserves_other_sources_and_old_versions_until_vacuum(
    spark, store_of
):
    source = store_of(
        tracking_runs=[
            tracking_run("mine"),
            tracking_run("hosted", run_source="hosted"),
        ],
        traces=[
            trace("secret", run_id="mine", agent_name="other"),
            trace("2", run_id="hosted"),
            trace("3", run_id=None),
        ],
    )
    store = Store.scratch(spark, "trial").load_from(source, CLEANUP_TABLES)
    scope = cleanup.Scope(None, False, "local")
    preview_counts = index_by_key(
        collect_rows(scope.counts(store, store)),
        "agent_name",
        "n_tracking_runs",
        "n_traces",
    )
    assert preview_counts == {"bot": (1, 1), "other": (0, 0)}
    cleanup.clean_up(store, scope, traces=True, confirmed=True)

    def get_trace_ids_across_versions():
        return sorted(
            row.trace_id for row in store.table("traces").read_all_versions().collect()
        )

    store.erase_superseded(timedelta(hours=1))
    assert get_trace_ids_across_versions() == ["2", "2", "3", "3", "secret"]
    store.erase_superseded(timedelta())
    assert (
        get_trace_ids_across_versions() == ["2", "3"]
        and store.superseded(timedelta()) == []
    )
    assert get_remaining_run_ids(store)["tracking_runs"] == {"hosted"}


def test_repair_previews_by_default_and_recovers_from_interruption(
    spark, store_of, tmp_path, stopped_at
):
    source = store_of(
        eval_runs=[
            make_run_row("doubled", num_examples=2),
            make_run_row("short", num_examples=2),
            make_run_row("unscored"),
            make_run_row("running", status="RUNNING", num_examples=1),
        ],
        eval_results=[
            *(
                result("doubled", "x", latency_ms=ms)
                for ms in (None, math.nan, 1.0, 1.0)
            ),
            *[result("short", "x"), result("orphan", "x")] * 2,
            result("unscored", "x", run_date=None),
        ],
        eval_scores_long=[score("doubled", "x", "tone", "pass")] * 4
        + [
            score(*key, "tone", None)
            for key in [("short", "x"), ("unscored", "y"), ("orphan", "x")]
        ]
        * 2,
    )
    store = Store(spark, tmp_path).load_from(source, schemas.HISTORY)
    snapshot = snapshot_tables(store)
    columns = ("status", "n_results", "n_scores", "n_dropped", "n_quarantined")
    expected = {
        "doubled": ("SUCCESS", 2, 2, 4, 0),
        "short": ("FAILED", 1, 1, 2, 0),
        "unscored": ("FAILED", 1, 1, 1, 0),
        "running": ("RUNNING", 0, 0, 0, 0),
        "orphan": (None, 0, 0, 0, 4),
    }
    assert (
        index_by_key(collect_rows(repair.repair_history(source)), "run_id", *columns)
        == expected
    )
    repair.repair_history(store)
    assert_unchanged(store, snapshot)

    stopped_at(
        lambda: repair.repair_history(store, confirmed=True),
        "overwrite",
        "eval_scores_long",
    )
    repair.repair_history(store, confirmed=True)
    orphans = snapshot_tables(store, map(repair.orphans_of, schemas.HISTORY[1:]))
    assert [row["copies"] for rows in orphans.values() for row in rows] == [2, 2]
    files_before = set(tmp_path.rglob("*"))
    rerun_report = index_by_key(
        collect_rows(repair.repair_history(store, confirmed=True)), "run_id", *columns
    )
    assert rerun_report == {
        run_id: (*row[:3], 0, 0)
        for run_id, row in expected.items()
        if run_id != "orphan"
    }
    assert set(tmp_path.rglob("*")) == files_before


def test_repair_checkpoints_only_suspect_rows_and_preserves_valid_rows(
    spark, store_of, tmp_path, monkeypatch
):
    results = [result("run", f"case_{n}") for n in range(40)]
    scores = [
        score("run", f"case_{n}", scorer, "pass")
        for n in range(40)
        for scorer in ("tone", "safety")
    ]
    source = store_of(
        eval_runs=[make_run_row("run", num_examples=40)],
        eval_results=[*results, results[0]],
        eval_scores_long=[*scores, scores[-1], score("orphan", "x", "tone", "pass")],
    )
    store = Store(spark, tmp_path).load_from(source, schemas.HISTORY)
    original_checkpoint = repair.checkpoint
    row_counts = []

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(repair, "checkpoint", checkpoint_and_count)
    report = collect_rows(repair.repair_history(store, confirmed=True))
    assert index_by_key(
        report,
        "run_id",
        "status",
        "n_results",
        "n_scores",
        "n_dropped",
        "n_quarantined",
    ) == {
        "run": ("SUCCESS", 40, 80, 2, 0),
        "orphan": (None, 0, 0, 0, 1),
    }
    expected_store = store_of(eval_results=results, eval_scores_long=scores)
    for spec in schemas.HISTORY[1:]:
        assert_same_rows(
            collect_rows(store.read(spec)), collect_rows(expected_store.read(spec))
        )
    assert max(row_counts) == 3


def test_merging_one_set_does_not_rewrite_other_buckets(spark, store_of, tmp_path):
    source = store_of(
        eval_examples=[example(set_id=n, record_id=n) for n in range(8)],
        eval_set_lines=make_upload_rows(make_eval_set_line("New?")),
    )
    store = Store(spark, tmp_path).load_from(source, [schemas.EVAL_EXAMPLES])
    files_before = set(Path(store.table("eval_examples").path).rglob("part-*"))

    merged_df = eval_sets.merge_sets(store, source.read("eval_set_lines"))
    assert index_by_key(
        collect_rows(merged_df), "record_id", "action"
    ) == dict.fromkeys(range(8), "kept") | {8: "inserted"}
    assert (
        len(files_before) > 4 and sum(not path.exists() for path in files_before) == 1
    )


def test_registry_upsert_is_idempotent(spark, store_of, tmp_path):
    store = Store(spark, tmp_path)
    initial_df = store_of(agent_configs=[config(), config(agent_name="Bot")]).read(
        "agent_configs"
    )
    updates_df = store_of(agent_configs=[config(endpoint_url="", tools=None)]).read(
        "agent_configs"
    )
    setup.upsert_registry(store, initial_df, "north", START)
    for _ in range(2):
        registry = collect_rows(
            setup.upsert_registry(store, updates_df, "south", after(days=1))
        )
        assert index_by_key(
            registry,
            "agent_name",
            "position",
            "owner",
            "registered_at",
            "endpoint_url",
            "tools",
        ) == {
            "Bot": (1, "north", START, None, config()["tools"]),
            "bot": (2, "south", after(days=1), None, []),
        }


def test_provisioned_tables_match_source_schema_and_row_counts(spark, data):
    source = Store(spark, data / "sf0.001")
    column_metadata = index_by_key(
        run_plan("create_history_tables", source), ("table_name", "column_name")
    )
    required_columns = {
        "run_id",
        "agent_name",
        "example_id",
        "scorer_name",
        "started_at",
        "created_at",
        "registered_at",
        "updated_at",
    }

    for table in ("agent_registry", "eval_runs", "eval_results", "eval_scores_long"):
        source_df = spark.read.parquet(f"{source.folder}/{table}.parquet")
        arrow_table = source_df.toArrow()
        for position, (column, data_type) in enumerate(source_df.dtypes, start=1):
            assert list(column_metadata.pop((table, column)).values())[2:] == [
                position,
                data_type,
                column in required_columns
                or (table, column) == ("agent_registry", "endpoint_name"),
                column == "run_date",
                len(arrow_table),
                arrow_table[column].null_count,
            ]
    assert not column_metadata


def test_load_preserves_duplicates_and_converts_nan_to_null(store_of):
    results = [result("run", "a", latency_ms=math.nan, run_date=None)] * 2 + [
        result("run", "b", latency_ms=1.0)
    ]
    column_stats = index_by_key(
        run_plan("create_history_tables", store_of(eval_results=results)),
        ("table_name", "column_name"),
        "n_rows",
        "n_null",
    )
    assert (
        column_stats["eval_results", "latency_ms"]
        == column_stats["eval_results", "run_date"]
        == (3, 2)
    )
    assert column_stats["eval_runs", "run_id"] == (0, 0)


def test_dashboard_refresh_overwrites_datasets(spark, store_of, tmp_path):
    history = store_of(
        eval_runs=[make_run_row("a"), make_run_row("b")],
        eval_results=[result("b", "x", False)] * 2,
    )
    (summary,) = collect_rows(dashboard.refresh(history, str(tmp_path)))
    assert [
        summary[name]
        for name in ("run_id", "trend_rows", "failing_rows", "scorer_rows")
    ] == ["b", 2, 2, 0]

    (summary,) = collect_rows(dashboard.refresh(store_of(), str(tmp_path)))
    assert (summary["run_id"], summary["trend_rows"]) == (None, 0)
    assert [
        spark.read.parquet(str(path)).count() for path in tmp_path.glob("*.parquet")
    ] == [0] * 6
