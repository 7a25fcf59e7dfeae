"""Data quality checks on the evaluation history: outages, throttling, and missing or inconsistent records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.names import JUDGES
from scoreloom.operators.gates import DEFAULT_GATES
from scoreloom.operators.monitoring.examples import CASE


def scorer_outages(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Return runs where at least half of the judge scores are errors, and whether the endpoint was also down."""
    return (
        scores.selectExpr(
            "run_id",
            f"scorer_name IN {JUDGES} AS by_judge",
            "value IS NULL AS is_error",
        )
        .groupBy("run_id")
        .agg(
            F.expr("count_if(by_judge) AS n_judge_rows"),
            F.expr("count_if(by_judge AND is_error) AS n_judge_errors"),
            F.expr("count_if(NOT by_judge) AS n_code_rows"),
            F.expr("count_if(NOT by_judge AND is_error) AS n_code_errors"),
        )
        .filter("n_judge_rows > 0 AND 2 * n_judge_errors >= n_judge_rows")
        .join(runs, "run_id", "left")
        .selectExpr(
            "run_id",
            "agent_name",
            "n_judge_rows",
            "n_judge_errors",
            "n_code_rows",
            "n_code_errors",
            "IF(n_code_rows > 0 AND 2 * n_code_errors >= n_code_rows, 'endpoint', 'judges') AS cause",
            "overall_pass_rate",
        )
    )


def throttling_impact(
    outcomes: DataFrame,
    tracking_runs: DataFrame,
    budget_ms: float = DEFAULT_GATES.max_p90_latency_ms,
) -> DataFrame:
    """Aggregate failures, latency budget violations and backoff time for throttled and unthrottled requests."""
    return (
        outcomes.join(
            tracking_runs.select("run_id", "agent_name", "run_source"), "run_id"
        )
        .groupBy(
            "agent_name",
            "run_source",
            F.expr("n_retries > 0 OR outcome = 'exhausted' AS throttled"),
        )
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr("count_if(outcome != 'ok') AS n_lost"),
            F.expr(
                f"count_if(outcome = 'ok' AND latency_ms > {budget_ms}) AS n_over_budget"
            ),
            F.expr("avg(IF(outcome = 'ok', latency_ms, NULL)) AS avg_latency_ms"),
            F.expr("sum(backoff_s) AS backoff_s"),
        )
    )


def history_audit(runs: DataFrame, results: DataFrame, scores: DataFrame) -> DataFrame:
    """Find inconsistencies caused by non-transactional writes: one row per run and `problem`, with its count `n`."""
    # Union results with scores to count both in one aggregation; result rows have a null `scorer_name`.
    details = results.select(*CASE, "run_date").unionByName(
        scores.select(*CASE, "run_date", "scorer_name"), allowMissingColumns=True
    )
    case_counts = details.groupBy(*CASE).agg(
        F.expr("count_if(scorer_name IS NULL) AS n_results"),
        F.expr("count(scorer_name) AS n_scores"),
        F.expr("size(collect_set(scorer_name)) AS n_scorers"),
    )
    run_counts = case_counts.groupBy("run_id").agg(
        F.expr("sum(n_results) AS result_rows"),
        F.expr("sum(n_results + n_scores) AS detail_rows"),
        F.expr("count_if(n_scores = 0) AS unscored_examples"),
        F.expr("count_if(n_results = 0) AS scores_without_result"),
        F.expr("sum(greatest(n_results - 1, 0)) AS repeated_results"),
        F.expr("sum(n_scores - n_scorers) AS repeated_scores"),
    )
    stored_runs = runs.selectExpr(
        "run_id", "num_examples", "run_date AS own_date", "true AS is_stored"
    )
    date_mismatches = (
        details.groupBy("run_id", "run_date")
        .count()
        .join(stored_runs, "run_id")
        .filter("run_date != own_date")
        .groupBy("run_id")
        .agg(F.expr("sum(count) AS other_date"))
    )
    return (
        run_counts.join(date_mismatches, "run_id", "left")
        .join(stored_runs, "run_id", "full")
        .selectExpr(
            "run_id",
            "IF(is_stored, 0, detail_rows) AS no_run_row",
            "num_examples - coalesce(result_rows, 0) AS missing_results",
            "unscored_examples",
            "scores_without_result",
            "repeated_results",
            "repeated_scores",
            "other_date",
        )
        .unpivot("run_id", None, "problem", "n")
        .filter("n > 0")
    )


def sync_status(tracking_runs: DataFrame, history_runs: DataFrame) -> DataFrame:
    """Count each agent's 'synced', 'stuck', 'not_synced' and 'history_only' runs, with their start time range."""
    sync_states = history_runs.groupBy(F.expr("tracking_run_id AS run_id")).agg(
        F.expr("IF(bool_or(status = 'SUCCESS'), 'synced', 'stuck') AS state")
    )
    tracked = tracking_runs.join(sync_states, "run_id", "left").selectExpr(
        "agent_name", "started_at", "coalesce(state, 'not_synced') AS state"
    )
    untracked = history_runs.join(
        tracking_runs.selectExpr("run_id AS tracking_run_id"),
        "tracking_run_id",
        "left_anti",
    ).selectExpr("agent_name", "started_at", "'history_only' AS state")
    return (
        tracked.unionByName(untracked)
        .groupBy("agent_name", "state")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("min(started_at) AS oldest_start"),
            F.expr("max(started_at) AS newest_start"),
        )
    )
