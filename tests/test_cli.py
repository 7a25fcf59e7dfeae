"""End-to-end CLI tests, from loading synthetic inputs to cleanup."""

import getpass
import json
import subprocess
from pathlib import Path

import pytest

from scoreloom import cli
from scoreloom.sources.tables import Store
from scoreloom.streaming.traces import LIVE_RUNS
from tests.rows import (
    TOOL_FILE_CONTENT,
    call,
    config,
    example,
    collect_rows,
    make_single_agent_tables,
    make_payload,
    result,
    make_run_row,
    trace,
    tracking_run,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: cli.main([*map(str, args), "--store", str(tmp_path / "store")])


def test_end_to_end_workflow_from_setup_to_dashboard_and_cleanup(
    spark, run, store_of, tmp_path, capsys
):
    store = Store(spark, tmp_path / "store")
    source = store_of(
        tracking_runs=[tracking_run()],
        traces=[trace("good"), trace("bad", 1, response=make_payload("Hm."))],
    )
    (tmp_path / "towns.json").write_text(json.dumps(TOOL_FILE_CONTENT))
    (tmp_path / "agents.jsonl").write_text(json.dumps(config()))

    assert run("setup") == 0
    run("load", "agent_configs", tmp_path / "agents.jsonl", "--format", "json")
    run("load-tools", tmp_path)
    run("register", "--owner", "travel team")
    run("build-set", "--out", tmp_path, "--as-of", "2026-01-15")
    run(
        "merge-set",
        tmp_path / "sets" / "agent_name=bot",
        "--agent",
        "bot",
        "--set-id",
        1,
    )
    for table in ("tracking_runs", "traces", "judge_replies"):
        run("load", table, source.table(table).path)
    assert "travel team" in capsys.readouterr().out
    assert store.read("eval_examples").count() == 10

    assert run("evaluate", "--agent", "bot", "--limit", 1, "--dry-run", "--sync") == 0
    assert (
        run("evaluate", "--set-files", tmp_path, "--tag", "run_type=release", "--sync")
        == cli.EXIT_GATE_VIOLATED
    )
    assert "pass_rate 50.00% < required 90.00%" in capsys.readouterr().out
    assert store.read("eval_runs").count() == 2
    assert (run("gates"), run("gates", "--min-pass-rate", 0.5)) == (
        cli.EXIT_GATE_VIOLATED,
        0,
    )

    run("stream", "scores", "--out", tmp_path / "live")
    assert (
        spark.read.parquet(str(tmp_path / "live" / "trace_scores.parquet")).count() == 2
    )

    run("cleanup", "--dry-runs-only", "--with-history")
    assert store.read("eval_runs").count() == 2
    run("cleanup", "--dry-runs-only", "--with-history", "--yes")
    assert [row["notes"] for row in collect_rows(store.read("eval_runs"))] == [
        "run_type=release"
    ]

    run("dashboard", "--out", tmp_path / "dashboard")
    run("report", "failing_examples_latest", "--out", tmp_path / "failing")
    assert [
        row.response for row in spark.read.parquet(str(tmp_path / "failing")).collect()
    ] == ["Hm."]
    run(
        "sql",
        "SELECT concat(count(*), ' results of ', min(owner)) FROM eval_results JOIN agent_registry USING (agent_name)",
    )
    assert "2 results of travel team" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="No run"):
        run("evaluate", "--agent", "misspelled")


def test_sync_train_and_predict_with_separate_history_store(spark, data, tmp_path):
    def run(*args):
        assert (
            cli.main(
                [
                    *map(str, args),
                    "--store",
                    str(data / "sf0.001"),
                    "--history",
                    str(tmp_path),
                ]
            )
            == 0
        )

    run("sync")
    run("resume")
    run("train", "latency", "--model", tmp_path / "model")
    run(
        "predict",
        "latency",
        "--model",
        tmp_path / "model",
        "--out",
        tmp_path / "predicted",
    )
    with_latency_df = (
        Store(spark, tmp_path).read("eval_results").filter("latency_ms > 0")
    )
    assert (
        spark.read.parquet(str(tmp_path / "predicted")).count()
        == with_latency_df.count()
        > 0
    )


def test_copying_a_store_is_idempotent(spark, run, store_of, tmp_path):
    source = store_of(traces=[trace("a"), trace("a")], agent_configs=[config()])
    for _ in range(2):
        run("setup", "--copy-from", source.folder)
    target = Store(spark, tmp_path / "store")
    assert [
        target.read(table).count() for table in ("traces", "agent_configs", "eval_runs")
    ] == [2, 1, 0]


def test_catalog_tables_reflect_writes_and_are_bound_to_one_store(
    spark, run, store_of, tmp_path
):
    source = store_of(
        eval_runs=[
            make_run_row("dry", notes="run_type=dry_run"),
            make_run_row("real", run_date=None),
        ]
    )

    def query_run_ids():
        return sorted(
            row.run_id
            for row in spark.sql("SELECT run_id FROM team.eval_runs").collect()
        )

    run("setup", "--namespace", "team")
    assert (
        query_run_ids() == []
        and len(spark.catalog.listTables("team", "eval_*|agent_registry")) >= 4
    )
    run("setup", "--copy-from", source.folder, "--namespace", "team")
    assert query_run_ids() == ["dry", "real"]
    run("cleanup", "--dry-runs-only", "--with-history", "--yes")
    assert query_run_ids() == ["real"]
    with pytest.raises(ValueError, match="already names"):
        cli.main(["setup", "--namespace", "team", "--store", str(tmp_path / "other")])


def test_stored_gate_thresholds_apply_to_commands_and_streams(
    spark, run, store_of, tmp_path
):
    source = store_of(
        **make_single_agent_tables(),
        eval_examples=[example()],
        traces=[trace("t")],
        eval_runs=[make_run_row("run", p90_latency_ms=800)],
    )
    run("setup", "--copy-from", source.folder)
    assert run("gates") == 0
    run("set-gates", "--max-p90-latency-ms", 500)
    run("set-gates", "--min-pass-rate", 0.5)
    assert (run("gates"), run("gates", "--max-p90-latency-ms", 900)) == (
        cli.EXIT_GATE_VIOLATED,
        0,
    )
    run("stream", "run-gates", "--out", tmp_path / "live")
    assert not Store(spark, tmp_path / "live").read(LIVE_RUNS).first().gates_passed


def test_cleanup_lists_every_deleted_run_and_retains_superseded_files(
    spark, run, store_of, tmp_path, capsys
):
    local_run_ids = [f"run-{index:02}" for index in range(50)]
    source = store_of(
        tracking_runs=[
            *map(tracking_run, local_run_ids),
            tracking_run("kept", run_source="hosted"),
        ]
    )
    run("setup", "--copy-from", source.folder)
    run("cleanup", "--all", "--run-source", "local", "--yes")
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("run-")
    ] == local_run_ids
    assert [
        row.run_id
        for row in Store(spark, tmp_path / "store").read("tracking_runs").collect()
    ] == ["kept"]

    run("superseded")
    assert capsys.readouterr().out == ""
    run("superseded", "--retention-days", 0)
    files = [
        str(path)
        for folder in capsys.readouterr().out.split()
        for path in Path(folder).rglob("part-*")
    ]
    assert spark.read.parquet(*files).count() == 51


def test_repair_requires_confirmation(spark, run, store_of, tmp_path):
    run("setup", "--copy-from", store_of(eval_results=[result("orphan", "x")]).folder)
    for args, expected_count in ([[], 1], [["--yes"], 0]):
        run("repair", *args)
        assert (
            Store(spark, tmp_path / "store").read("eval_results").count()
            == expected_count
        )


def test_reports_unresponsive_agent_among_healthy_agents(store_of, capsys):
    tables = make_single_agent_tables() | {
        "tracking_runs": [tracking_run(), tracking_run("down", agent_name="dead")]
    }
    store = store_of(
        **tables,
        eval_examples=[example()],
        endpoint_calls=[call(), call(status=500, run_id="down")],
    )
    args = ["evaluate", "--answers", "calls", "--store", store.folder]
    assert (cli.main(args), cli.main([*args, "--require-answers"])) == (
        0,
        cli.EXIT_RUN_UNANSWERED,
    )
    assert "dead" in capsys.readouterr().out.rpartition("1 run(s) got no answer")[2]


def test_live_run_records_user_and_git_sha(spark, run, store_of, tmp_path, monkeypatch):
    monkeypatch.setattr(getpass, "getuser", lambda: "sam")
    monkeypatch.setattr(subprocess, "check_output", lambda *args, **kwargs: "abc123\n")
    run(
        "setup",
        "--copy-from",
        store_of(agent_configs=[config()], eval_examples=[example()]).folder,
    )
    with pytest.raises(SystemExit, match="No run"):
        run("evaluate", "--answers", "live", "--judge", "builtins:str", "--record")
    recorded_run = Store(spark, tmp_path / "store").read("tracking_runs").first()
    assert (recorded_run.triggered_by, recorded_run.git_sha) == ("sam", "abc123")


@pytest.mark.parametrize(
    "words",
    [
        ["evaluate", "--tag", "bare"],
        ["evaluate", "--answers", "live"],
        ["cleanup"],
        ["report", "nonsense"],
    ],
)
def test_rejects_missing_or_invalid_arguments(run, words):
    with pytest.raises(SystemExit):
        run(*words)
