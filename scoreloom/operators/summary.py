"""Aggregate results into one summary row per run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.payloads import TOKEN_COUNTS
from scoreloom.operators.skew import GroupOrdering

RUN_COLUMNS = ("run_id", "agent_name", "started_at", "run_date")
MEASURED_COLUMNS = (
    "trace_id",
    "overall_pass",
    "latency_ms",
    "estimated_cost_usd",
    *TOKEN_COUNTS,
)
PERCENTILES = {"p50_latency_ms": 0.5, "p90_latency_ms": 0.9, "p99_latency_ms": 0.99}

METRICS = {
    "num_examples": "CAST(count(*) AS int)",
    "num_passed": "CAST(count_if(overall_pass) AS int)",
    "num_failed": "CAST(count_if(NOT overall_pass) AS int)",
    "overall_pass_rate": "try_divide(count_if(overall_pass), count(overall_pass))",
    **{
        name: f"max(IF(latency_rank - 1 = rint({quantile}D * (n_latencies - 1)), latency_ms, NULL))"
        for name, quantile in PERCENTILES.items()
    },
    "avg_cost_usd": "avg(estimated_cost_usd)",
    "total_cost_usd": "sum(estimated_cost_usd)",
    "total_input_tokens": "coalesce(sum(input_tokens), 0)",
    "total_output_tokens": "coalesce(sum(output_tokens), 0)",
    "total_tokens": "coalesce(sum(total_tokens), 0)",
}


def summarise_runs(results: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Return one row per run with `RUN_COLUMNS` and the `METRICS` aggregated from `MEASURED_COLUMNS`.

    Percentiles are exact and not interpolated: each is the latency at index p * (n - 1), rounded half to even.
    `sized_by` is an optional DataFrame that is cheaper to count and has at least as many rows per `run_id`.
    """
    ranked = GroupOrdering(
        ["run_id"], ["latency_ms", "trace_id"], sized_by
    ).running_total(
        results.select(*RUN_COLUMNS, *MEASURED_COLUMNS),
        F.expr("CAST(latency_ms IS NOT NULL AS int)"),
        "latency_rank",
        total="n_latencies",
    )
    return ranked.groupBy(*RUN_COLUMNS).agg(
        *(F.expr(f"{metric} AS {name}") for name, metric in METRICS.items())
    )
