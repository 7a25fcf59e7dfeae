"""Streams end with the batch result, however their input is ordered, repeated, cut up or interrupted."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.plans import sql
from scoreloom.sources.tables import Store, Table
from scoreloom.streaming import alerts, judging, throttling, traces
from scoreloom.streaming.parking import pending_traces_spec
from scoreloom.streaming.runner import Pace
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    after,
    call,
    append_table_file,
    example,
    index_by_key,
    collect_rows,
    logged,
    make_single_agent_tables,
    reply,
    run_plan,
    make_run_row,
    trace,
    tracking_run,
)

STATIC_TABLES = ("tracking_runs", "eval_examples", "agent_configs", "tool_data")
NAMED_SCORES_SQL = f"SELECT * FROM ({sql.build_statement('scores_long')}) WHERE scorer_name IS NOT NULL"

JOBS = {
    "scores": (
        traces.score_traces,
        ["traces"],
        traces.TRACE_SCORES,
        sql.build_statement("stream_score_traces"),
    ),
    "logged scores": (
        traces.append_logged_scores,
        ["traces"],
        traces.LOGGED_SCORES,
        NAMED_SCORES_SQL,
    ),
    "run gates": (
        traces.watch_run_gates,
        ["traces"],
        traces.LIVE_RUNS,
        sql.build_statement("stream_run_gates"),
    ),
    "throttling": (
        throttling.watch_throttling,
        ["endpoint_calls"],
        throttling.THROTTLING,
        sql.build_statement("stream_throttling"),
    ),
    "judging": (
        judging.match_judge_replies,
        ["traces", "judge_replies"],
        judging.JUDGED_TRACES,
        sql.build_statement("stream_judge_matching"),
    ),
    "alerts": (
        alerts.raise_deviation_alerts,
        ["eval_runs"],
        alerts.ALERTS,
        sql.build_statement("stream_deviation_alerts"),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_shuffled_repeated_and_interrupted_input_gives_the_batch_result(
    spark, data, tmp_path, monkeypatch, name
):
    job, streamed, target, expected_sql = JOBS[name]
    sample = data / "sf0.001"
    source = Store(spark, tmp_path)
    output = Store(spark, tmp_path / "output")
    for table in STATIC_TABLES:
        shutil.copyfile(sample / f"{table}.parquet", tmp_path / f"{table}.parquet")

    def deliver_share(start, end):
        for table in streamed:
            rows = pq.read_table(sample / f"{table}.parquet")
            order = np.random.default_rng(5).permutation(len(rows))
            append_table_file(
                tmp_path,
                table,
                rows.take(order[int(start * len(rows)) : int(end * len(rows))]),
            )

    deliver_share(0, 0.6)
    job(source, output).awaitTermination()

    write = Table._write

    def write_half_and_stop(table, rows, path):
        write(
            table,
            rows.filter("hash(*) % 2 = 0") if table.spec == target else rows,
            path,
        )
        if table.spec == target:
            raise OSError("stopped")

    deliver_share(0.4, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "_write", write_half_and_stop)
        job(source, output).awaitTermination()
    job(source, output).awaitTermination()

    expected = run_sql(expected_sql, sample)
    assert len(expected) > 0
    assert_same_rows(
        collect_rows(output.read(target).select(expected.column_names)),
        expected.to_pylist(),
    )


@pytest.mark.parametrize("name", JOBS)
def test_an_empty_batch_writes_no_rows(spark, store_of, tmp_path, name):
    job, _, target, _ = JOBS[name]
    output = Store(spark, tmp_path)
    job(store_of(), output).awaitTermination()
    assert output.read(target).isEmpty()


def test_a_running_job_follows_a_partitioned_table_as_it_grows_and_is_rewritten(
    spark, store_of, tmp_path
):
    def runs(*latencies):
        rows = [
            make_run_row(str(day), started_at=after(days=day), p90_latency_ms=ms)
            for day, ms in enumerate(latencies)
        ]
        return store_of(eval_runs=rows).read("eval_runs")

    store = Store(spark, tmp_path)
    history = store.table("eval_runs").prepare()
    query = alerts.raise_deviation_alerts(store, store, Pace(interval="1 second"))
    try:
        history.append(runs(100, 110, None))
        query.processAllAvailable()
        assert store.read(alerts.ALERTS).isEmpty()
        history.upsert(runs(100, 110, 500).filter("run_id = '2'"), ["run_id"])
        query.processAllAvailable()
    finally:
        query.stop()
    assert index_by_key(collect_rows(store.read(alerts.ALERTS)), "run_id", "value") == {
        "2": 500
    }


def test_unpaired_traces_and_nameless_feedback_are_quarantined_once(
    spark, store_of, tmp_path
):
    arriving = [
        trace("paired", assessments=[logged("tone", "yes"), logged(None, "no")]),
        trace("stray", run_id=None),
    ]
    source = store_of(**make_single_agent_tables(), eval_examples=[example()])
    output = Store(spark, tmp_path)
    for _ in range(2):
        append_table_file(source.folder, "traces", arriving)
        traces.append_logged_scores(source, output).awaitTermination()

    assert index_by_key(
        collect_rows(output.read("quarantine")), "row_key", "reason"
    ) == {
        "stray": "no run or example",
        "run/paired/1": "scorer_name is null",
    }
    assert [
        path.name for path in Path(output.table(traces.LOGGED_SCORES).path).glob("*=*")
    ] == ["run_date=2026-01-10"]


def test_replies_count_within_ten_minutes_across_midnight_in_any_order(
    spark, store_of, tmp_path
):
    def at(**offset):
        return after(hours=11, seconds=55 * 60, **offset)

    source = store_of()
    output = Store(spark, tmp_path)
    deliveries = [
        (
            "judge_replies",
            [
                reply("early", "no", replied_at=at(microseconds=-1)),
                reply("a", "yes", replied_at=at(minutes=7)),
            ],
        ),
        (
            "traces",
            [trace("t", request_time=at()), trace("retried", request_time=at(days=1))],
        ),
        (
            "judge_replies",
            [
                reply("b", "No", replied_at=at(minutes=10)),
                reply("late", "no", replied_at=at(minutes=10.001)),
            ],
        ),
    ]
    for table, rows in deliveries:
        append_table_file(source.folder, table, rows)
        judging.match_judge_replies(source, output).awaitTermination()

    assert index_by_key(
        collect_rows(output.read(judging.JUDGED_TRACES)),
        "trace_id",
        "judges",
        "any_fail",
        "last_reply_at",
    ) == {
        "t": (["a", "b"], True, at(minutes=10)),
        "retried": ([], False, None),
    }


def test_a_late_run_withdraws_the_alert_of_a_later_one(spark, store_of, tmp_path):
    def runs(latency_by_day):
        return [
            make_run_row(f"day {day}", started_at=after(days=day), p90_latency_ms=ms)
            for day, ms in latency_by_day.items()
        ]

    def standing_alerts():
        alerts.raise_deviation_alerts(source, output).awaitTermination()
        return index_by_key(
            collect_rows(output.read(alerts.ALERTS)), "run_id", "direction"
        )

    source = store_of(eval_runs=runs({0: 100, 1: 110, 60: 500}))
    output = Store(spark, tmp_path)
    assert standing_alerts() == {"day 60": "up"}
    append_table_file(source.folder, "eval_runs", runs({30: 600}))
    assert standing_alerts() == {"day 30": "up"}


def test_a_new_agent_and_a_long_silent_one_cause_no_search_of_the_history(
    spark, store_of, tmp_path, monkeypatch
):
    history = [
        make_run_row(f"run {day}", started_at=after(days=day)) for day in range(12)
    ]
    source = store_of(eval_runs=history)
    output = Store(spark, tmp_path)
    read = Table.read
    days_read = []
    alerts.raise_deviation_alerts(source, output).awaitTermination()

    def note_and_read(table, partitions=None):
        days_read.extend(partitions if table.spec == alerts.SEEN_RUNS else [])
        return read(table, partitions)

    monkeypatch.setattr(Table, "read", note_and_read)
    append_table_file(
        source.folder,
        "eval_runs",
        [
            make_run_row(name, agent_name=name, started_at=after(days=90))
            for name in ("bot", "new")
        ],
    )
    alerts.raise_deviation_alerts(source, output).awaitTermination()
    assert sorted(days_read) == [
        after(days=day).date() for day in (7, 8, 9, 10, 11, 90)
    ]


def test_twenty_batches_on_one_day_write_only_what_they_change(
    spark, store_of, tmp_path
):
    source = store_of()
    output = Store(spark, tmp_path)
    for batch in range(20):
        append_table_file(
            source.folder, "endpoint_calls", [call(sent_at=after(minutes=5 * batch))]
        )
    throttling.watch_throttling(
        source, output, Pace(files_per_batch=1)
    ).awaitTermination()

    periods = output.table(throttling.THROTTLING)
    assert [row.n_calls for row in periods.read().collect()] == [2] * 10
    assert periods.read_all_versions().count() == 20

    seen = output.table(throttling.SEEN_CALLS)
    extent = seen.extent_of(periods.read().limit(1), "window_start")
    one_period = seen.read().filter(extent.covers("window_start"))
    assert len(one_period.collect()) == 2
    scan = one_period._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2

    append_table_file(source.folder, "endpoint_calls", [])
    throttling.watch_throttling(
        source, output, Pace(compact_every=1)
    ).awaitTermination()
    assert spark.read.parquet(periods.path).count() == 10


@pytest.mark.parametrize("name", ["scores", "run gates"])
def test_a_trace_that_precedes_its_run_is_taken_up_when_the_run_arrives(
    spark, store_of, tmp_path, name
):
    job, _, target, _ = JOBS[name]
    arriving = [
        trace("prompt"),
        trace("early", run_id="late"),
        trace("stray", run_id="never"),
    ]
    source = store_of(
        **make_single_agent_tables(), eval_examples=[example()], traces=arriving
    )
    output = Store(spark, tmp_path)

    def caught_up():
        job(source, output).awaitTermination()
        return [
            sorted(row.run_id for row in output.read(table).collect())
            for table in (target, pending_traces_spec(job.__name__))
        ]

    assert caught_up() == [["run"], ["late", "never"]]
    append_table_file(source.folder, "tracking_runs", [tracking_run("late")])
    assert caught_up() == [["late", "run"], ["never"]]


def test_an_alert_needs_ten_calls_of_which_half_are_retryable(store_of):
    statuses = {
        "half": [429] * 5 + [200] * 5,
        "less": [503] * 4 + [None, 500] + [200] * 4,
        "few": [429] * 9,
    }
    calls = [
        call(status=status, agent_name=name, sent_at=after(seconds=599))
        for name in statuses
        for status in statuses[name]
    ]
    calls.append(
        call(
            status=400,
            body="Error code: 429",
            agent_name="few",
            sent_at=after(seconds=600),
        )
    )
    periods = run_plan("stream_throttling", store_of(endpoint_calls=calls * 2))
    assert index_by_key(
        periods,
        ("agent_name", "window_start"),
        "n_calls",
        "n_ok",
        "n_retryable",
        "alert",
    ) == {
        ("half", after()): (10, 5, 5, True),
        ("less", after()): (10, 4, 4, False),
        ("few", after()): (9, 0, 9, False),
        ("few", after(minutes=10)): (1, 0, 1, False),
    }


def test_a_live_summary_counts_pending_examples_and_lets_equal_figures_pass(store_of):
    def answered(run, verdicts, latency):
        feedback = (
            [logged("tone", verdict), logged("estimated_cost_usd", "0.015625")]
            for verdict in verdicts
        )
        return [
            trace(
                f"{run}{n}", n, run_id=run, assessments=own, execution_duration=latency
            )
            for n, own in enumerate(feedback)
        ]

    traces = (
        answered("edge", ["yes"] * 9 + ["no"], 6000.0)
        + answered("slow", [None], 6000.5)
        + answered("bad", ["no"], 1.0)
    )
    runs = [tracking_run(run) for run in ("edge", "slow", "bad", "idle")]
    store = store_of(
        tracking_runs=runs,
        eval_examples=[example(n) for n in range(12)],
        traces=traces * 2,
    )
    figures = (
        "num_examples",
        "overall_pass_rate",
        "p90_latency_ms",
        "avg_cost_usd",
        "n_pending",
        "gates_passed",
    )
    assert index_by_key(run_plan("stream_run_gates", store), "run_id", *figures) == {
        "edge": (10, 0.9, 6000.0, 0.015625, 2, True),
        "slow": (1, None, 6000.5, 0.015625, 11, False),
        "bad": (1, 0.0, 1.0, 0.015625, 11, False),
    }
