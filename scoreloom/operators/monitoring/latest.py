"""Drill-downs into the latest run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numbers import nan_to_null
from scoreloom.operators.monitoring.trends import RUN_ORDER
from scoreloom.operators.skew import GroupOrdering, top_n_per_group, lookup

HEADLINE_COLUMNS = (
    "run_id",
    "agent_name",
    "started_at",
    "overall_pass_rate",
    "p90_latency_ms",
    "avg_cost_usd",
)


def latest_first_order() -> list[Column]:
    """Return the sort expressions that order runs from latest to earliest."""
    return [F.desc(name) for name in RUN_ORDER]


def latest_run(runs: DataFrame) -> DataFrame:
    """Return the summary metrics of the most recently started run across all agents."""
    return runs.orderBy(latest_first_order()).limit(1).select(*HEADLINE_COLUMNS)


def get_latest_run_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the latest run's results. The run ID is collected first to enable file skipping in the scan."""
    latest = latest_run(runs).first()
    return results.filter(F.col("run_id") == (latest.run_id if latest else None))


def category_breakdown(run_results: DataFrame) -> DataFrame:
    """Aggregate one run's results by category, with `position` 1 for the lowest pass rate."""
    categories = run_results.groupBy("category").agg(*_category_metrics())
    return (
        GroupOrdering([], ["pass_rate", "category"], run_results)
        .numbered(categories)
        .selectExpr(
            "category", "CAST(position AS int)", "* EXCEPT (category, position)"
        )
    )


def failing_examples(run_results: DataFrame) -> DataFrame:
    """Rank one run's failed results by category and example ID; ties share a `position`."""
    failed = run_results.filter("NOT overall_pass").withColumn(
        "example", F.struct("category", "example_id")
    )
    cumulative_counts = GroupOrdering([], ["example"], failed).running_total(
        failed.groupBy("example").count(), F.col("count"), "rows_so_far"
    )
    return lookup(failed, cumulative_counts, ["example"], "inner").selectExpr(
        "CAST(rows_so_far - count + 1 AS int) AS position",
        "example_id",
        "category",
        "request",
        "response",
        "latency_ms",
        "estimated_cost_usd",
    )


def category_breakdown_per_agent(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate each agent's latest run by category, including the IDs of failed examples."""
    latest_runs = top_n_per_group(runs, ["agent_name"], latest_first_order()).select(
        "run_id", "agent_name"
    )
    failed_ids = F.expr(
        "sort_array(collect_set(IF(NOT overall_pass, example_id, NULL))) AS failing_examples"
    )
    return (
        results.drop("agent_name")
        .transform(lookup, latest_runs, ["run_id"], "inner")
        .groupBy("agent_name", "category", "run_id")
        .agg(*_category_metrics(), failed_ids)
    )


def _category_metrics() -> list[Column]:
    """Return the per-category aggregates. Unlike in the run summary, a null verdict counts as not passed."""
    return [
        F.expr("count(*) AS n_examples"),
        F.expr("count_if(overall_pass) / count(*) AS pass_rate"),
        F.avg(nan_to_null("latency_ms")).alias("avg_latency_ms"),
        F.avg(nan_to_null("estimated_cost_usd")).alias("avg_cost_usd"),
    ]
