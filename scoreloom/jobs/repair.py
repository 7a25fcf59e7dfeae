"""Repair a history that was written without transactions.

A repair depends only on inputs that it never changes: which runs exist, and the distinct rows of each. An interrupted
repair therefore makes the same decisions when it is restarted.

Most of a history is valid. Hashes identify the suspect cases, and only their rows are compared in full.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.jobs.history import History
from scoreloom.operators.skew import lookup
from scoreloom.schemas import EVAL_RESULTS, EVAL_RUNS, EVAL_SCORES_LONG, TableSpec
from scoreloom.session import checkpoint, run_concurrently, stored
from scoreloom.sources.tables import Store, Table

_CASE_KEY = ("run_id", "example_id")
_COUNTS = ("n_results", "n_scores", "n_dropped", "n_quarantined")
_COPIES_PER_ROW = 10_000


def orphans_of(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for detail rows without a run, each stored once with a `copies` count."""
    return replace(
        spec,
        name=f"orphaned_{spec.name}",
        columns=f"row_key string, copies bigint, {spec.columns}",
    )


def repair_history(store: Store, confirmed: bool = False) -> DataFrame:
    """Repair the history and report each run's resulting `status` and retained, dropped and quarantined row counts.

    Detail rows without a run are quarantined. Results are deduplicated. Identical scores are capped at the number of
    results for their example, since two examples may share an id. A successful run with missing results, or with a
    result that has no scores, is marked FAILED. Tables change only if `confirmed`, and only in the affected partitions.
    """
    history = History(store) if confirmed else None
    runs = store.read(EVAL_RUNS)
    result_plan = _plan_result_repairs(
        _replace_nan_with_null(store.read(EVAL_RESULTS)), runs
    )
    score_plan = _plan_score_repairs(
        _replace_nan_with_null(store.read(EVAL_SCORES_LONG)), runs, result_plan
    )
    report = checkpoint(_build_repair_report(runs, result_plan, score_plan))

    if history:
        run_concurrently(
            store.spark,
            lambda: _repair_detail_table(history.results, result_plan, store),
            lambda: _repair_detail_table(history.scores, score_plan, store),
        )
        failed_runs = runs.join(
            report.filter("newly_failed"), "run_id", "left_semi"
        ).withColumn("status", F.lit("FAILED"))
        history.runs.upsert(checkpoint(failed_runs), ["run_id"])
    return report.drop("newly_failed")


def _replace_nan_with_null(details: DataFrame) -> DataFrame:
    return details.withColumns(
        {
            name: F.nanvl(name, F.lit(None))
            for name, dtype in details.dtypes
            if dtype == "double"
        }
    )


def _plan_result_repairs(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each distinct result with its `copies` count, `has_run` flag and number of copies to retain (`kept`)."""
    suspect_cases = _find_suspect_cases(results, runs)
    suspect_rows = _count_copies(
        _join_on_case_hash(results, suspect_cases, "left_semi"), runs
    )
    return _union_valid_rows(
        suspect_rows.withColumn("kept", F.expr("bigint(has_run)")),
        results,
        suspect_cases,
    )


def _plan_score_repairs(
    scores: DataFrame, runs: DataFrame, result_plan: DataFrame
) -> DataFrame:
    """Return each distinct score with `copies`, `has_run` and `kept` columns, as in `_plan_result_repairs`."""
    suspect_cases = _find_suspect_cases(scores, runs)
    result_counts = (
        _join_on_case_hash(result_plan, suspect_cases, "left_semi")
        .groupBy(*_CASE_KEY)
        .agg(F.sum("kept").alias("n_kept"))
    )
    suspect_rows = lookup(
        _count_copies(_join_on_case_hash(scores, suspect_cases, "left_semi"), runs),
        result_counts,
        _CASE_KEY,
    )
    copies_to_keep = F.expr("IF(has_run, least(copies, greatest(n_kept, 1)), 0)")
    return _union_valid_rows(
        suspect_rows.withColumn("kept", copies_to_keep).drop("n_kept"),
        scores,
        suspect_cases,
    )


def _find_suspect_cases(details: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the `case_hash` of each case with no run or with duplicate rows.

    A hash collision only adds an extra case to compare.
    """
    case_hash = F.xxhash64(*_CASE_KEY).alias("case_hash")
    # Nearly all hashes are unique, so partial aggregation would fill memory without reducing the shuffle.
    hashes = details.select(
        case_hash, F.hash(*details.columns).alias("row_hash")
    ).repartition("case_hash", "row_hash")
    duplicate_cases = (
        hashes.groupBy(hashes.columns).count().filter("count > 1").select("case_hash")
    )
    cases = details.select("run_id", case_hash).distinct()
    orphaned_cases = lookup(
        cases, runs.select("run_id"), ["run_id"], "left_anti"
    ).select("case_hash")
    return stored(duplicate_cases.union(orphaned_cases).distinct(), "suspect-cases")


def _join_on_case_hash(
    details: DataFrame, suspect_cases: DataFrame, how: str
) -> DataFrame:
    return details.join(
        suspect_cases, F.xxhash64(*_CASE_KEY) == F.col("case_hash"), how
    )


def _union_valid_rows(
    suspect_rows: DataFrame, details: DataFrame, suspect_cases: DataFrame
) -> DataFrame:
    valid_rows = _join_on_case_hash(details, suspect_cases, "left_anti").selectExpr(
        "*", "1L AS copies", "true AS has_run", "1L AS kept"
    )
    return checkpoint(suspect_rows).unionByName(valid_rows)


def _count_copies(details: DataFrame, runs: DataFrame) -> DataFrame:
    row_counts = details.groupBy(details.columns).agg(F.count("*").alias("copies"))
    return lookup(
        row_counts, runs.selectExpr("run_id", "true AS has_run"), ["run_id"]
    ).fillna({"has_run": False})


def _build_repair_report(
    runs: DataFrame, results: DataFrame, scores: DataFrame
) -> DataFrame:
    common_exprs = (
        *_CASE_KEY,
        "IF(has_run, copies - kept, 0) AS n_dropped",
        "IF(has_run, 0, copies) AS n_quarantined",
    )
    sums = [F.sum(name).alias(name) for name in _COUNTS]
    is_partially_written = (
        "status = 'SUCCESS' AND (n_results < num_examples OR lacks_scores)"
    )
    return (
        results.selectExpr(*common_exprs, "kept AS n_results", "0 AS n_scores")
        .unionByName(
            scores.selectExpr(*common_exprs, "0 AS n_results", "kept AS n_scores")
        )
        .groupBy(*_CASE_KEY)
        .agg(*sums)
        .groupBy("run_id")
        .agg(F.expr("bool_or(n_results > 0 AND n_scores = 0) AS lacks_scores"), *sums)
        .join(runs.select("run_id", "status", "num_examples"), "run_id", "full")
        .fillna(0, list(_COUNTS))
        .withColumn("newly_failed", F.expr(is_partially_written))
        .selectExpr(
            "run_id",
            "IF(newly_failed, 'FAILED', status) AS status",
            *_COUNTS,
            "newly_failed",
        )
    )


def _repair_detail_table(table: Table, repair_plan: DataFrame, store: Store) -> None:
    if partitions := table.partitions_of(repair_plan.filter("kept < copies")):
        orphaned_rows = repair_plan.filter("NOT has_run").withColumn(
            "row_key", _row_hash(table.spec)
        )
        store.table(orphans_of(table.spec)).prepare().append_new(
            orphaned_rows, ["row_key"]
        )
        # Explode in two steps so that no single array has to hold all copies of a row.
        retained_rows = (
            repair_plan.filter(table.falls_on(partitions) & (F.col("kept") > 0))
            .withColumn(
                "first_copy", F.expr(f"explode(sequence(1, kept, {_COPIES_PER_ROW}))")
            )
            .selectExpr(
                "*",
                f"explode(sequence(first_copy, least(kept, first_copy + {_COPIES_PER_ROW - 1})))",
            )
        )
        table.overwrite(retained_rows, partitions)


def _row_hash(spec: TableSpec) -> Column:
    row = F.struct(*spec.schema.names, "copies").withField(
        "created_at", F.unix_micros("created_at")
    )
    return F.sha2(F.to_json(row), 256)
