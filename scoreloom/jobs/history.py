"""Write runs to the three history tables.

There are no cross-table transactions, so the run row acts as the commit marker: detail rows are written
first, replacing any partial output of an interrupted attempt, and the row with status SUCCESS is written last.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import schemas
from scoreloom.jobs.quarantine import Quarantine, incomplete_scores
from scoreloom.operators.agents import with_config
from scoreloom.operators.feedback import explode_feedback
from scoreloom.operators.results import build_logged_results
from scoreloom.operators.sieve import KeyFilter
from scoreloom.operators.skew import lookup
from scoreloom.operators.summary import METRICS, summarise_runs
from scoreloom.operators.tags import with_tags
from scoreloom.session import checkpoint, run_concurrently
from scoreloom.sources.tables import Partitions, Store


class History:
    """Writer for a store's history tables."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.runs, self.results, self.scores = (
            store.table(spec).prepare() for spec in schemas.HISTORY
        )
        self.quarantine = Quarantine(store)

    def record(
        self, details: DataFrame, summarise: Callable[[], DataFrame]
    ) -> DataFrame:
        """Upsert runs and their detail rows by tracking ID, within the same date partitions.

        `details` holds `result_rows` keyed by history run ID. While they are written, `summarise` computes the run
        rows, which are returned. Both DataFrames are reused and must not depend on these tables' files,
        so they should be checkpointed.
        """

        def write_details() -> Partitions:
            if dates := self.results.partitions_of(details):
                self.record_details(details.select("run_id").distinct(), details, dates)
            return dates

        run_rows, dates = run_concurrently(self.spark, summarise, write_details)
        if not dates:
            return run_rows
        tracking_ids = run_rows.select("tracking_run_id")
        if not set(dates).isdisjoint(self.runs.partitions()):
            # Another tool may have stored the same tracked run under a different run ID.
            existing_ids = (
                self.runs.read(dates)
                .join(tracking_ids, "tracking_run_id", "left_semi")
                .select("run_id")
            )
            if not (
                superseded_ids := existing_ids.join(run_rows, "run_id", "left_anti")
            ).isEmpty():
                self.delete_details(superseded_ids)
        self.runs.replace(tracking_ids, run_rows, dates)
        return run_rows

    def delete_details(self, run_ids: DataFrame) -> None:
        """Delete the result and score rows of the given runs."""
        run_concurrently(
            self.spark,
            lambda: self.results.delete(run_ids),
            lambda: self.scores.delete(run_ids),
        )

    def record_details(
        self, run_ids: DataFrame, details: DataFrame, dates: Partitions | None = None
    ) -> None:
        """Replace the result and score rows of the given runs, quarantining incomplete score rows."""

        def write_scores() -> None:
            # Repartition before exploding the feedback, so the shuffle moves one row per answer instead of sixteen.
            scores = self.scores.acceptable(
                explode_feedback(self.scores.arrange(details))
            )
            self.scores.replace(run_ids, scores, dates, arranged=True)

        run_concurrently(
            self.spark,
            lambda: self.results.replace(run_ids, details, dates),
            write_scores,
            lambda: self.quarantine.add(
                incomplete_scores(explode_feedback(details), self.scores)
            ),
        )


def with_history_ids(df: DataFrame, trial: str | None = None) -> DataFrame:
    """Replace `run_id` with the history run ID, add `tracking_run_id` and keep the original as `source_run_id`.

    The history stores each tracked run once, whether it was synced or scored. A `trial` (a limited or dry-run
    evaluation) is a separate run with its own tracking ID. The history run ID is derived deterministically from the
    tracking ID, so it is stable across task retries and job restarts.
    """
    tracking_id = F.concat_ws("/", "run_id", F.lit(trial))
    history_id = F.regexp_replace(
        F.sha2(tracking_id, 256), r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    return df.withColumns(
        {
            "source_run_id": F.col("run_id"),
            "tracking_run_id": tracking_id,
            "run_id": history_id,
        }
    )


def describe_runs(summaries: DataFrame, runs: DataFrame, store: Store) -> DataFrame:
    """Enrich the summaries of tracked `runs` with the metadata that `eval_runs` stores for a completed run."""
    df = summaries.join(with_tags(runs).drop("agent_name", "started_at"), "run_id")
    if store.table(schemas.AGENT_CONFIGS).exists():
        df = with_config(
            df,
            store.read("agent_configs"),
            "endpoint_name",
            "eval_dataset_table AS dataset_table",
        )
    return df.withColumns(
        {
            "status": F.lit("SUCCESS"),
            "notes": F.expr("concat('run_type=', tags.run_type)"),
        }
    )


def sync_runs(store: Store, history: History) -> DataFrame:
    """Add the tracked runs that are not yet in the history and return their new run rows."""
    synced_ids = (
        history.runs.read()
        .selectExpr("tracking_run_id AS run_id")
        .filter("run_id IS NOT NULL")
    )
    runs = lookup(store.read("tracking_runs"), synced_ids, ["run_id"], "left_anti")
    results = _build_run_results(runs, store)

    def summarise() -> DataFrame:
        return checkpoint(
            with_history_ids(describe_runs(summarise_runs(results), runs, store))
        )

    return history.record(with_history_ids(results), summarise)


def resume_syncs(store: Store, history: History) -> DataFrame:
    """Resume syncs that were interrupted after writing their run row, and return the updated run rows.

    A sync whose traces no longer exist cannot be completed and is marked FAILED.
    """
    pending = checkpoint(history.runs.read().filter("status IN ('RUNNING', 'FAILED')"))
    runs = lookup(
        store.read("tracking_runs"),
        pending.selectExpr("tracking_run_id AS run_id"),
        ["run_id"],
        "left_semi",
    )
    results = _build_run_results(runs, store)
    summaries = summarise_runs(results).select(
        F.expr("run_id AS tracking_run_id"), F.struct(*METRICS).alias("fresh")
    )
    updates = {
        metric: F.expr(f"IF(fresh IS NULL, {metric}, fresh.{metric})")
        for metric in METRICS
    }
    updates["status"] = F.expr("IF(fresh IS NULL, 'FAILED', 'SUCCESS')")
    run_rows = checkpoint(
        lookup(pending, summaries, ["tracking_run_id"])
        .withColumns(updates)
        .select(pending.columns)
    )

    finished = run_rows.filter("status = 'SUCCESS'").select(
        "tracking_run_id", "run_id", "run_date"
    )
    details = (
        results.drop("run_date")
        .withColumnRenamed("run_id", "tracking_run_id")
        .join(finished, "tracking_run_id")
    )
    history.record_details(finished.select("run_id"), details)
    history.runs.upsert(run_rows, ["run_id"])
    return run_rows


def _build_run_results(runs: DataFrame, store: Store) -> DataFrame:
    key_filter = KeyFilter(runs.select("run_id", "set_id"))
    traces = key_filter.sift(store.read("traces"), "run_id")
    examples = key_filter.sift(store.read("eval_examples"), "set_id")
    return checkpoint(build_logged_results(traces, runs, examples))
