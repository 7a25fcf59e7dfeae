"""Two-sigma anomaly detection against a baseline of the same agent's previous runs."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from scoreloom.functions.numbers import EPSILON, nan_to_null
from scoreloom.operators.monitoring.latest import latest_first_order
from scoreloom.operators.monitoring.trends import RUN_ORDER
from scoreloom.operators.skew import GroupOrdering, top_n_per_group

BASELINE_RUNS = 5
SIGMAS = 2

# Maps each monitored metric to its baseline, delta and flag column names in `compute_latest_deviation`.
METRICS = {
    "overall_pass_rate": (
        "baseline_pass_rate",
        "pass_rate_delta",
        "pass_rate_is_anomalous",
    ),
    "p90_latency_ms": (
        "baseline_p90_latency_ms",
        "p90_latency_delta_ms",
        "latency_is_anomalous",
    ),
    "avg_cost_usd": (
        "baseline_avg_cost_usd",
        "avg_cost_delta_usd",
        "cost_is_anomalous",
    ),
}


def compute_latest_deviation(runs: DataFrame) -> DataFrame:
    """Return the latest metrics, baselines, deltas and anomaly flags for each agent with at least two runs."""
    recent_runs = top_n_per_group(
        select_monitored_metrics(runs),
        ["agent_name"],
        latest_first_order(),
        BASELINE_RUNS + 1,
        "age",
    )
    statistics = [F.expr(f"""struct(
                max(IF(age = 1, {metric}, NULL)) AS value,
                avg(IF(age > 1, {metric}, NULL)) AS mean,
                stddev_samp(IF(age > 1, {metric}, NULL)) AS stddev
            ) AS {metric}""") for metric in METRICS]
    metric_exprs, flag_exprs = [], []
    for metric, (baseline, delta, flag) in METRICS.items():
        difference = f"{metric}.value - {metric}.mean"
        metric_exprs += [
            f"{metric}.value AS {metric}",
            f"{metric}.mean AS {baseline}",
            f"{_zero_if_negligible(difference)} AS {delta}",
        ]
        flag_exprs.append(f"{_is_anomalous(difference, f'{metric}.stddev')} AS {flag}")
    return (
        recent_runs.groupBy("agent_name")
        .agg(
            F.max(F.struct(*RUN_ORDER)).alias("latest"),
            F.expr("count(*) AS n_runs"),
            *statistics,
        )
        .filter("n_runs > 1")
        .selectExpr(
            "agent_name",
            "latest.run_id",
            "latest.started_at",
            *metric_exprs,
            *flag_exprs,
        )
    )


def rolling_deviation(
    runs: DataFrame, size_reference: DataFrame | None = None
) -> DataFrame:
    """Compare each run after an agent's first to a rolling baseline of preceding runs, with one row per metric."""

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-BASELINE_RUNS, -1)
        metric_stats = [
            F.struct(
                F.lit(metric).alias("metric"),
                F.col(metric).alias("value"),
                F.count(metric).over(baseline_window).cast("int").alias("n_baseline"),
                F.avg(metric).over(baseline_window).alias("baseline_mean"),
                F.stddev_samp(metric).over(baseline_window).alias("stddev"),
            )
            for metric in METRICS
        ]
        return {
            "checks": F.when(
                F.lag("run_id").over(window).isNotNull(), F.array(*metric_stats)
            )
        }

    return (
        GroupOrdering(["agent_name"], RUN_ORDER, size_reference)
        .looking_back(
            select_monitored_metrics(runs), BASELINE_RUNS, build_baseline_columns
        )
        .selectExpr("run_id", "agent_name", "started_at", "inline(checks)")
        .selectExpr(
            "run_id",
            "metric",
            "agent_name",
            "started_at",
            "value",
            "n_baseline",
            "baseline_mean",
            f"{_zero_if_negligible('stddev')} AS baseline_stddev",
            f"{_is_anomalous('value - baseline_mean', 'stddev')} AS is_anomalous",
        )
    )


def alerts(deviations: DataFrame) -> DataFrame:
    """Return the anomalous rows of `rolling_deviation`, with the `direction` in which the metric moved."""
    return deviations.filter("is_anomalous").selectExpr(
        "run_id",
        "metric",
        "agent_name",
        "started_at",
        "value",
        "baseline_mean",
        "IF(value > baseline_mean, 'up', 'down') AS direction",
    )


def select_monitored_metrics(runs: DataFrame) -> DataFrame:
    """Select the columns needed for anomaly detection, converting NaN metrics to null."""
    return runs.select(
        "agent_name",
        *RUN_ORDER,
        *(nan_to_null(metric).alias(metric) for metric in METRICS),
    )


def _zero_if_negligible(difference: str) -> str:
    return f"IF(abs({difference}) < {EPSILON}, 0, {difference})"


def _is_anomalous(difference: str, stddev: str) -> str:
    """Build the SQL anomaly predicate; always false if the baseline is constant or has fewer than two values."""
    return f"({stddev} >= {EPSILON} AND nanvl(abs({difference}) - {SIGMAS} * {stddev}, 0) >= {EPSILON}) IS TRUE"
