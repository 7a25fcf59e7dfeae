"""Delete dry runs, or all runs for an agent or run source, from the tracking store and history tables."""

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom import schemas
from scoreloom.jobs.history import History
from scoreloom.names import DRY_RUN, DRY_RUN_NOTE
from scoreloom.operators.tags import with_tags
from scoreloom.session import run_concurrently
from scoreloom.sources.tables import Store, Table

_COUNTS = ("n_tracking_runs", "n_traces", "n_history_runs", "n_results", "n_scores")


@dataclass(frozen=True)
class Scope:
    """Deletion criteria: dry runs or all runs, optionally filtered by agent and run source."""

    agent: str | None = None
    dry_runs_only: bool = True
    run_source: str | None = None

    def __post_init__(self) -> None:
        if self.agent is None and self.run_source is None and not self.dry_runs_only:
            raise ValueError("A fresh start needs an agent or a run source.")

    @property
    def takes_unlinked_traces(self) -> bool:
        """Whether traces are matched by agent rather than run ID. True only for a full reset of an agent."""
        return not self.dry_runs_only and self.run_source is None

    def tracking_runs(self, runs: DataFrame) -> DataFrame:
        """Return the tracking runs in scope, with their `run_type`."""
        tagged_runs_df = with_tags(runs).select(
            "run_id", "agent_name", "run_source", "started_at", "tags.run_type"
        )
        return self._narrow(tagged_runs_df, F.col("run_type") == DRY_RUN)

    def history_runs(self, runs: DataFrame) -> DataFrame:
        """Return the history runs in scope."""
        return self._narrow(runs, F.col("notes") == DRY_RUN_NOTE)

    def counts(self, tracking: Store, history: Store) -> DataFrame:
        """Count the records that would be deleted for each agent."""
        scope_name = "dry_runs" if self.dry_runs_only else "all"
        return _filter_by_values(
            preview(tracking, history, self.run_source),
            scope=scope_name,
            agent_name=self.agent,
        )

    def _narrow(self, runs: DataFrame, is_dry_run: Column) -> DataFrame:
        runs = _filter_by_values(
            runs, agent_name=self.agent, run_source=self.run_source
        )
        return runs.filter(is_dry_run) if self.dry_runs_only else runs


def preview(
    tracking: Store, history: Store, run_source: str | None = None
) -> DataFrame:
    """Count the records that would be deleted per agent for each `scope` ('dry_runs' and 'all'). Read-only."""
    tracking_runs_df = with_tags(
        _filter_by_values(tracking.read("tracking_runs"), run_source=run_source)
    ).selectExpr("run_id", "agent_name", f"tags.run_type = '{DRY_RUN}' AS in_dry_runs")
    history_runs_df = _filter_by_values(
        history.read("eval_runs"), run_source=run_source
    ).selectExpr("run_id", "agent_name", f"notes = '{DRY_RUN_NOTE}' AS in_dry_runs")
    for table, count_col in {
        "eval_results": "n_results",
        "eval_scores_long": "n_scores",
    }.items():
        history_runs_df = history_runs_df.join(
            history.read(table).groupBy("run_id").agg(F.count("*").alias(count_col)),
            "run_id",
            "left",
        )
    trace_counts_df = (
        tracking.read("traces")
        .groupBy("agent_name", "run_id")
        .agg(F.count_distinct("trace_id").alias("n_traces"))
    )

    # A full agent reset matches traces on their own agent_name; narrower scopes match on run_id.
    match_by_run = run_source is not None
    count_dfs = [
        tracking_runs_df.selectExpr("*", "true AS in_all", "1 AS n_tracking_runs"),
        history_runs_df.selectExpr("*", "true AS in_all", "1 AS n_history_runs"),
        trace_counts_df.selectExpr("*", f"{not match_by_run} AS in_all"),
        trace_counts_df.drop("agent_name").join(
            tracking_runs_df.selectExpr("*", f"{match_by_run} AS in_all"), "run_id"
        ),
    ]
    scope_aggs = [
        F.struct(
            F.lit(scope).alias("scope"),
            *(
                F.expr(
                    f"coalesce(sum(IF(in_{scope}, {count_col}, 0)), 0) AS {count_col}"
                )
                for count_col in _COUNTS
            ),
        )
        for scope in ("all", "dry_runs")
    ]
    return (
        functools.reduce(
            functools.partial(DataFrame.unionByName, allowMissingColumns=True),
            count_dfs,
        )
        .groupBy("agent_name")
        .agg(F.array(*scope_aggs).alias("scopes"))
        .selectExpr("agent_name", "inline(scopes)")
    )


def clean_up(
    tracking: Store,
    scope: Scope,
    *,
    traces: bool = False,
    history: Store | None = None,
    confirmed: bool = False,
) -> None:
    """Delete the tracking runs in scope and, optionally, their traces and history. No-op unless `confirmed`.

    Child rows are deleted before their parent runs, so a rerun can still find any remaining rows. The underlying
    files are retained; `Store.superseded` lists them for purging.
    """
    if not confirmed:
        return
    runs_table = tracking.table(schemas.TRACKING_RUNS).prepare()
    traces_table = tracking.table(schemas.TRACES).prepare() if traces else None
    tasks = [functools.partial(_clean_tracking_tables, runs_table, traces_table, scope)]
    if history:
        tasks.append(functools.partial(_clean_history, History(history), scope))
    run_concurrently(tracking.spark, *tasks)


def _clean_tracking_tables(runs: Table, traces: Table | None, scope: Scope) -> None:
    delete_keys_df = scope.tracking_runs(runs.read()).select("run_id")
    if traces:
        agent_key_df = runs.spark.range(1).select(
            F.lit(scope.agent).alias("agent_name")
        )
        traces.delete(agent_key_df if scope.takes_unlinked_traces else delete_keys_df)
    runs.delete(delete_keys_df)


def _clean_history(history: History, scope: Scope) -> None:
    delete_keys_df = scope.history_runs(history.runs.read()).select("run_id")
    history.delete_details(delete_keys_df)
    history.runs.delete(delete_keys_df)


def _filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each column, skipping filters whose value is None."""
    for column, value in filters.items():
        df = df if value is None else df.filter(F.col(column) == value)
    return df
