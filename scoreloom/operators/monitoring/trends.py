"""Quality, latency and cost over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.dates import utc_month, utc_week
from scoreloom.functions.numbers import EPSILON, nan_to_null
from scoreloom.operators.agents import with_config
from scoreloom.operators.scorers.cost import PRICE_COLUMNS, compute_token_cost
from scoreloom.operators.skew import GroupOrdering
from scoreloom.operators.summary import PERCENTILES

# Runs can share a start time, so `run_id` is the tiebreaker.
RUN_ORDER = ("started_at", "run_id")

_COST_COLUMNS = ("avg_cost_usd", "total_cost_usd")


def run_trend(runs: DataFrame) -> DataFrame:
    """Return each run's stored metrics and its chronological `position` across all agents."""
    columns = [
        "agent_name",
        "run_source",
        "started_at",
        "num_examples",
        "overall_pass_rate",
        *PERCENTILES,
    ]
    columns += [*_COST_COLUMNS, "total_tokens"]
    return (
        GroupOrdering([], RUN_ORDER)
        .numbered(runs.select("run_id", *columns))
        .select("run_id", "position", *columns)
    )


def agent_trend(runs: DataFrame) -> DataFrame:
    """Return each run's stored latency, token and cost metrics and its chronological `position` per agent."""
    columns = [
        "started_at",
        *PERCENTILES,
        "total_input_tokens",
        "total_output_tokens",
        "total_tokens",
        *_COST_COLUMNS,
    ]
    numbered = GroupOrdering(["agent_name"], RUN_ORDER).numbered(
        runs.select("run_id", "agent_name", *columns)
    )
    return numbered.select("run_id", "agent_name", "position", *columns)


def scorer_pass_rates(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the pass rate per stored run and scorer, ignoring scores without a verdict."""
    scorer_stats = (
        scores.filter("pass_fail IS NOT NULL")
        .groupBy("run_id", "scorer_name")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(pass_fail = 'pass') AS n_pass"),
            F.avg(nan_to_null("numeric_value")).alias("avg_numeric_value"),
        )
    )
    return scorer_stats.join(runs, "run_id").selectExpr(
        "run_id",
        "scorer_name",
        "agent_name",
        "started_at",
        "n",
        "n_pass",
        "n_pass / n AS pass_rate",
        "avg_numeric_value",
    )


def coverage_drift(
    scores: DataFrame, baseline_weeks: int = 4, drift_threshold: float = 0.05
) -> DataFrame:
    """Compare the weekly mean fact-coverage ratio per agent and category with the preceding calendar weeks."""
    weekly = (
        scores.filter(
            "scorer_name = 'tool_fact_coverage_ratio' AND numeric_value IS NOT NULL"
        )
        .filter(~F.isnan("numeric_value"))
        .groupBy("agent_name", "category", utc_week("created_at").alias("week_start"))
        .agg(F.expr("count(*) AS n"), F.expr("sum(numeric_value) AS total"))
    )
    # Each window partition has one row per week, so its size is bounded regardless of the agent's volume.
    baseline_window = (
        Window.partitionBy("agent_name", "category")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    return weekly.select(
        "agent_name",
        "category",
        "week_start",
        "n",
        F.expr("total / n AS mean_ratio"),
        (F.sum("total").over(baseline_window) / F.sum("n").over(baseline_window)).alias(
            "baseline_ratio"
        ),
    ).withColumn(
        "drifting",
        F.expr(
            f"(baseline_ratio - mean_ratio - {drift_threshold}D >= {EPSILON}) IS TRUE"
        ),
    )


def spend_report(
    results: DataFrame, configs: DataFrame, registry: DataFrame
) -> DataFrame:
    """Aggregate monthly tokens and cost per agent and usage source, both as stored and at current prices."""
    monthly = (
        deduplicate_results(results)
        .groupBy(
            "agent_name", utc_month("created_at").alias("month"), "token_usage_source"
        )
        .agg(
            F.expr("count(*) AS n_examples"),
            F.expr("coalesce(sum(input_tokens), 0) AS all_input"),
            F.expr("coalesce(sum(output_tokens), 0) AS all_output"),
            F.sum(nan_to_null("estimated_cost_usd")).alias("stored_cost_usd"),
            F.expr(
                "sum(input_tokens) FILTER (WHERE output_tokens IS NOT NULL) AS priced_input"
            ),
            F.expr(
                "sum(output_tokens) FILTER (WHERE input_tokens IS NOT NULL) AS priced_output"
            ),
        )
    )
    return (
        with_config(monthly, configs, *PRICE_COLUMNS)
        .join(registry.select("agent_name", "owner"), "agent_name", "left")
        .select(
            "agent_name",
            "month",
            "token_usage_source",
            "owner",
            "n_examples",
            F.expr("all_input AS input_tokens"),
            F.expr("all_output AS output_tokens"),
            "stored_cost_usd",
            compute_token_cost("priced_input", "priced_output").alias(
                "repriced_cost_usd"
            ),
        )
    )


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Remove exact duplicates and drop `request` and `response`, which are hashed first to reduce shuffle size."""
    text_columns = ("request", "response")
    return (
        results.withColumns({name: F.xxhash64(name) for name in text_columns})
        .distinct()
        .drop(*text_columns)
    )
