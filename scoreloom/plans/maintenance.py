"""Plans that run table maintenance jobs on a scratch copy and report the resulting state."""

import functools
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import schemas
from scoreloom.jobs import cleanup, dashboard, repair, setup
from scoreloom.jobs.history import History, resume_syncs, sync_runs
from scoreloom.plans.inputs import DEFAULT_JOB_TIME
from scoreloom.schemas import TableSpec
from scoreloom.session import checkpoint, new_work_folder
from scoreloom.sources.tables import Store

_TRACKING_TABLES = (schemas.TRACKING_RUNS, schemas.TRACES)
_CLEANUP_TABLES = (*_TRACKING_TABLES, *schemas.HISTORY)


def create_history_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the registry and history tables, load the stored rows, rerun setup and describe the columns."""
    scratch = Store.scratch(spark, "setup")
    setup.create_tables(scratch)
    scratch.load_from(Store(spark, folder), setup.PROVISIONED_TABLES)
    setup.create_tables(scratch)
    return setup.describe_tables(scratch)


def upsert_agent_registry(
    spark: SparkSession,
    folder: str,
    owner: str = "unknown",
    now: datetime = DEFAULT_JOB_TIME,
) -> DataFrame:
    """Upsert every configured agent and return the updated registry."""
    store = Store(spark, folder)
    scratch = Store.scratch(spark, "registry").load_from(
        store, [schemas.AGENT_REGISTRY]
    )
    return setup.upsert_registry(scratch, store.read("agent_configs"), owner, now)


def sync_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append missing runs to the history and return before and after row counts per table and day."""
    store = Store(spark, folder)
    scratch = Store.scratch(spark, "sync").load_from(store, schemas.HISTORY)
    sync_runs(store, History(scratch))
    return _compare_table_counts(
        store, scratch, schemas.HISTORY, "run_date"
    ).selectExpr(
        "table_name",
        "run_date",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )


def resume_history_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Try to resume each interrupted sync and return its resulting state."""
    store = Store(spark, folder)
    history = History(Store.scratch(spark, "resume").load_from(store, schemas.HISTORY))
    interrupted = resume_syncs(store, history).select("run_id")
    columns = (
        "run_id",
        "tracking_run_id",
        "status",
        "num_examples",
        "overall_pass_rate",
        "p90_latency_ms",
    )
    return _with_detail_counts(
        history.runs.read().select(*columns).join(interrupted, "run_id", "left_semi"),
        history,
    )


def repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the history and return each run's stored status and its detail, dropped and quarantined row counts."""
    scratch = Store.scratch(spark, "repair").load_from(
        Store(spark, folder), schemas.HISTORY
    )
    removed_counts = repair.repair_history(scratch, confirmed=True).select(
        "run_id", "n_dropped", "n_quarantined"
    )
    history = History(scratch)
    report = _with_detail_counts(
        removed_counts.join(
            history.runs.read().select("run_id", "status"), "run_id", "left"
        ),
        history,
    )
    return report.select(
        "run_id", "status", "n_results", "n_scores", "n_dropped", "n_quarantined"
    )


def register_history_tables(
    spark: SparkSession, folder: str, namespace: str | None = None
) -> DataFrame:
    """Register the tables in the catalog and count rows per day after registration, cleanup of dry runs and sync."""
    scratch = Store.scratch(spark, "named").load_from(
        Store(spark, folder),
        (*_CLEANUP_TABLES, schemas.AGENT_REGISTRY, schemas.EVAL_EXAMPLES),
    )
    if namespace is None:
        namespace = f"rehearsal_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION '{new_work_folder(spark, 'namespace')}'"
        )

    def snapshot_row_counts(stage: str) -> DataFrame:
        tables = (
            spark.table(f"{namespace}.{spec.name}").selectExpr(
                f"'{stage}' AS stage",
                f"'{spec.name}' AS table_name",
                f"date({spec.partition or 'NULL'}) AS run_date",
            )
            for spec in setup.PROVISIONED_TABLES
        )
        unioned = functools.reduce(DataFrame.unionByName, tables)
        return checkpoint(
            unioned.groupBy(unioned.columns).agg(F.count("*").alias("n_rows"))
        )

    setup.register_tables(scratch, namespace)
    initial_counts = snapshot_row_counts("registered")
    cleanup.clean_up(
        scratch, cleanup.Scope(), traces=True, history=scratch, confirmed=True
    )
    post_cleanup_counts = snapshot_row_counts("cleaned")
    sync_runs(scratch, History(scratch))
    return initial_counts.union(post_cleanup_counts).union(
        snapshot_row_counts("synced")
    )


def cleanup_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview, per agent, what a cleanup of dry runs and a full reset would each delete."""
    store = Store(spark, folder)
    return cleanup.preview(store, store)


def cleanup_dry_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Delete all dry runs and count the remaining rows per table and run."""
    scratch = Store.scratch(spark, "cleanup").load_from(
        Store(spark, folder), _CLEANUP_TABLES
    )
    cleanup.clean_up(
        scratch, cleanup.Scope(), traces=True, history=scratch, confirmed=True
    )
    remaining = _union_tables(
        scratch.read, _CLEANUP_TABLES, F.expr("coalesce(run_id, '') AS run_id")
    )
    return remaining.groupBy("table_name", "run_id").agg(F.expr("count(*) AS n_rows"))


def reset_agent_history(
    spark: SparkSession, folder: str, agent: str | None = None
) -> DataFrame:
    """Reset one agent (default: the one with the most runs) and return before and after row counts per table and agent."""
    store = Store(spark, folder)
    scratch = Store.scratch(spark, "reset").load_from(store, _CLEANUP_TABLES)
    agent = _busiest_agent(store) if agent is None else agent
    if agent is not None:
        cleanup.clean_up(
            scratch,
            cleanup.Scope(agent, dry_runs_only=False),
            traces=True,
            history=scratch,
            confirmed=True,
        )
    return _compare_table_counts(store, scratch, _CLEANUP_TABLES, "agent_name")


def purge_runs_by_source(
    spark: SparkSession,
    folder: str,
    run_source: str = "local",
    retention: timedelta = timedelta(),
) -> DataFrame:
    """Delete one source's runs, vacuum superseded files and return before and after row counts per table and agent.

    The after counts include rows in all remaining files, not just the current table version.
    """
    store = Store(spark, folder)
    scratch = Store.scratch(spark, "purge")
    scratch.load_from(store, _TRACKING_TABLES)
    cleanup.clean_up(
        scratch,
        cleanup.Scope(dry_runs_only=False, run_source=run_source),
        traces=True,
        confirmed=True,
    )
    scratch.erase_superseded(retention)
    all_versions = _union_tables(
        lambda spec: scratch.table(spec).read_all_versions(),
        _TRACKING_TABLES,
        "agent_name",
    )
    return _compare_row_counts(
        _union_tables(store.read, _TRACKING_TABLES, "agent_name"), all_versions
    )


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six dashboard datasets and return the summary counters."""
    return dashboard.refresh(Store(spark, folder), new_work_folder(spark, "dashboard"))


def _busiest_agent(store: Store) -> str | None:
    run_counts = store.read("tracking_runs").groupBy("agent_name").count()
    top_row = run_counts.orderBy(F.desc("count"), "agent_name").first()
    return top_row and top_row.agent_name


def _with_detail_counts(runs: DataFrame, history: History) -> DataFrame:
    for count_col, table in {
        "n_results": history.results,
        "n_scores": history.scores,
    }.items():
        row_counts = table.read().groupBy("run_id").agg(F.count("*").alias(count_col))
        runs = runs.join(row_counts, "run_id", "left").fillna(0, [count_col])
    return runs


def _union_tables(
    read: Callable[[TableSpec], DataFrame],
    specs: Iterable[TableSpec],
    column: Column | str,
) -> DataFrame:
    tables = (
        read(spec).select(F.lit(spec.name).alias("table_name"), column)
        for spec in specs
    )
    return functools.reduce(DataFrame.unionByName, tables)


def _compare_table_counts(
    before: Store, after: Store, specs: Iterable[TableSpec], group_col: str
) -> DataFrame:
    return _compare_row_counts(
        _union_tables(before.read, specs, group_col),
        _union_tables(after.read, specs, group_col),
    )


def _compare_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        before.withColumn("is_after", F.lit(False))
        .unionByName(after.withColumn("is_after", F.lit(True)))
        .groupBy(before.columns)
        .agg(
            F.expr("count_if(NOT is_after) AS rows_before"),
            F.expr("count_if(is_after) AS rows_after"),
        )
    )
