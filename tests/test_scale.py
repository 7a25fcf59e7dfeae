"""Tests for the query plan properties needed to handle large and skewed inputs."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoreloom import session
from scoreloom.jobs import evaluate, setup
from scoreloom.operators.sieve import MAX_KEYS, KeyFilter
from scoreloom.operators.skew import MAX_GROUP_ROWS_SETTING, GroupOrdering, lookup
from scoreloom.operators.steps import with_steps
from scoreloom.plans.catalog import PLANS
from scoreloom.sources.tables import Store
from tests.comparison import assert_same_rows
from tests.rows import (
    after,
    call,
    example,
    collect_rows,
    make_single_agent_tables,
    reply,
    trace,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, data, settings):
    def explain(name):
        with settings(
            {
                "spark.sql.debug.maxToStringFields": 1000,
                "spark.sql.maxMetadataStringLength": 10_000,
            }
        ):
            return get_physical_plan(PLANS[name](spark, str(data / "sf0.001")))

    return explain


@pytest.fixture
def skewed(spark):
    rng = random.Random(6)
    groups = ["hot"] * 4 + [None, "a", "b", "c"]
    rows = [
        (rng.choice(groups), rng.choice([None, 1, 2]), index, rng.randrange(3))
        for index in range(900)
    ]
    return spark.createDataFrame(
        [*rows, ("single", 1, 900, 0)], "grp string, time int, id int, amount int"
    )


def test_group_ordering_matches_standard_windows_when_groups_are_split(
    skewed, settings
):
    def build_columns(window):
        return {
            "previous": F.lag("id").over(window),
            "recent": F.sum("amount").over(window.rowsBetween(-3, -1)),
        }

    window = Window.partitionBy("grp").orderBy("time", "id")
    totals = {
        "so_far": F.sum("amount").over(window),
        "total": F.sum("amount").over(Window.partitionBy("grp")),
    }
    ordering = GroupOrdering(["grp"], ["time", "id"])
    with settings({MAX_GROUP_ROWS_SETTING: 50}):
        totals_df = ordering.running_total(skewed, F.col("amount"), "so_far", "total")
        assert_same_rows(
            collect_rows(totals_df), collect_rows(skewed.withColumns(totals))
        )
        assert_same_rows(
            collect_rows(ordering.looking_back(skewed, 3, build_columns)),
            collect_rows(skewed.withColumns(build_columns(window))),
        )


def test_window_partition_size_is_bounded_by_limit_plus_lookback(skewed, settings):
    def count_partition_rows(window):
        return {
            "seen": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
        }

    with settings({MAX_GROUP_ROWS_SETTING: 50}):
        sizes_df = GroupOrdering([], ["time", "id"]).looking_back(
            skewed, 3, count_partition_rows
        )
    assert sizes_df.agg(F.max("seen")).first()[0] == 53


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, settings):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(1000).groupBy(F.expr("id div 2 AS key")).count()
    low_thresholds = {
        f"spark.sql.adaptive.{name}": "100k"
        for name in (
            "skewJoin.skewedPartitionThresholdInBytes",
            "advisoryPartitionSizeInBytes",
        )
    }
    with settings(NO_BROADCAST | low_thresholds):
        joined_df = (
            lookup(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.max("value"), F.sum("count"))
        )
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "score_all",
        "result_rows",
        "run_summary",
        "secret_exposure",
        "expand_month_ranges",
    ],
)
def test_payloads_are_scanned_and_parsed_once_inside_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"FileScan parquet \[[^]]*response", plan)) == 1
    assert len(re.findall(r"parseJson\(concat\(\[, response", plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_payloads_are_shuffled_once_without_broadcast_joins(plan_of, settings):
    with settings(NO_BROADCAST):
        lines = plan_of("score_all").splitlines()
    path_to_root, depth = [], None
    for line in reversed(lines):
        indent = len(line) - len(line.lstrip(" :+-"))
        if (
            indent < depth
            if depth is not None
            else re.search(r"FileScan parquet \[[^]]*response", line)
        ):
            path_to_root.append(line[indent:].split()[0])
            depth = indent
    assert path_to_root[0] == "FileScan" and path_to_root.count("Exchange") == 1


def test_independent_computations_share_projections(spark):
    long_chain = [
        {"_twice": F.expr("id * 2")},
        {"square": F.expr("_twice * _twice")},
        {"more": F.expr("square + 1")},
    ]
    short_chain = [{"next": F.expr("id + 1")}, {"negative": F.expr("-next")}]
    result_df = with_steps(spark.range(3, 4), long_chain, short_chain)
    assert collect_rows(result_df) == [
        {"id": 3, "next": 4, "square": 36, "negative": -4, "more": 37}
    ]
    assert (
        result_df._jdf.queryExecution().analyzed().toString().count("Project")
        == len(long_chain) + 1
    )


def test_nightly_evaluation_prunes_old_partitions(spark, store_of, tmp_path):
    times = [after(days=-30), after()]
    source = store_of(
        **make_single_agent_tables(),
        eval_examples=[example()],
        traces=[trace(str(time), request_time=time) for time in times],
        endpoint_calls=[call(sent_at=time) for time in times],
        judge_replies=[reply("safety", "yes", replied_at=time) for time in times],
    )
    store = Store(spark, tmp_path)
    setup.import_tables(store, source)
    old_files = list(tmp_path.glob(f"*/*={times[0].date()}/part-*"))
    for path in old_files:
        path.write_bytes(b"spoiled on purpose, so that reading it would fail the job")

    assert len(old_files) == 3
    for job in (evaluate.evaluate_traces, evaluate.evaluate_calls):
        assert (
            job(store, evaluate.Options(since=after())).runs.first().num_examples == 1
        )


def test_table_read_preserves_session_tuning_config(spark, store_of):
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    original_conf = dict(new_session.conf.getAll)
    Store(new_session, store_of().folder).read("traces")
    assert dict(new_session.conf.getAll.items() - original_conf.items()).keys() <= {
        "spark.sql.variant.allowDuplicateKeys"
    }


def test_month_range_regex_runs_once_per_answer_not_per_fact(plan_of):
    (projection,) = [
        line for line in plan_of("missed_facts").splitlines() if "through|thru" in line
    ]
    assert "AS _searched" in projection


def test_plans_do_not_force_broadcast_joins(plan_of, settings):
    with settings(NO_BROADCAST):
        assert "Broadcast" not in plan_of("score_all") + plan_of(
            "weather_lookup"
        ) + plan_of("spend_report")


def test_key_filter_broadcasts_only_up_to_max_keys(spark, settings):
    df = spark.range(2 * MAX_KEYS)
    with settings(NO_BROADCAST):
        small_filter = KeyFilter(df.selectExpr("id % 3 AS id"))
        large_filter = KeyFilter(df.limit(MAX_KEYS + 1))
        assert "Exchange hash" not in get_physical_plan(small_filter.sift(df, "id"))
        assert "Broadcast" not in get_physical_plan(df.join(large_filter.keys, "id"))
    assert (
        small_filter.sift(df, "id").count(),
        large_filter.sift(df, "id").count(),
    ) == (3, 2 * MAX_KEYS)
    assert KeyFilter(df.limit(0)).sift(df, "id").isEmpty()


def test_scans_prune_unused_text_columns_and_push_down_filters(plan_of):
    assert "response" not in plan_of("pair_results")
    assert "rationale" not in plan_of("scorer_pass_rate_trend")
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(run_id,", plan_of("category_breakdown_latest")
    )


def test_deviation_applies_window_group_limit_before_its_only_shuffle(plan_of):
    before_shuffle, after_shuffle = reversed(plan_of("deviation").split("Exchange"))
    assert "WindowGroupLimit" in before_shuffle and "FileScan" not in after_shuffle


def test_intermediate_results_use_session_shared_folder(spark):
    session.checkpoint(spark.range(3))
    assert (
        session.get_shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
    assert session.new_work_folder(spark, "trial").startswith(
        session.get_shared_folder(spark)
    )


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_work_folder(spark, "trial")
