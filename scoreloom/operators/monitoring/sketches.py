"""Approximate metrics over the full history, using mergeable sketches whose size does not grow with row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.dates import utc_month
from scoreloom.operators.summary import PERCENTILES


def latency_percentiles(results: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate latency percentiles per agent and month, per agent and overall, with rank error about 1/`accuracy`."""
    return (
        results.filter("latency_ms IS NOT NULL AND NOT isnan(latency_ms)")
        .withColumn("month", utc_month("created_at"))
        .rollup("agent_name", "month")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'agent_month' WHEN 1 THEN 'agent' ELSE 'all' END AS level"
            ),
            F.expr("count(*) AS n"),
            F.percentile_approx(
                "latency_ms", list(PERCENTILES.values()), accuracy
            ).alias("estimates"),
        )
        .selectExpr(
            "level",
            "agent_name",
            "month",
            "n",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def approx_answer_cardinality(results: DataFrame) -> DataFrame:
    """Count distinct examples and answers per agent and month: exact up to 4,096, then with about 1.6% error.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect its estimate.
    Values are hashed first because the sketch would otherwise ignore empty strings.
    """

    def approx_distinct_sql(column: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column}))))"

    return results.groupBy("agent_name", utc_month("created_at").alias("month")).agg(
        F.expr("count(response) AS n_answers"),
        F.expr(f"{approx_distinct_sql('example_id')} AS distinct_examples"),
        F.expr(f"{approx_distinct_sql('response')} AS distinct_answers"),
    )


def frequent_failure_reasons(scores: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the rationales whose estimated share of a scorer's failures is at least `min_share`.

    Rationales are free text and mostly unique, so counting them exactly would shuffle nearly all of them.
    The sketch's count error is less than 0.1% of the scorer's failures.
    """
    top_k = int(1 / min_share) + 1
    return (
        scores.filter("pass_fail = 'fail' AND rationale IS NOT NULL")
        .groupBy("scorer_name")
        .agg(
            F.expr("count(*) AS n_failures"),
            F.expr(f"approx_top_k(rationale, {top_k}, 10000) AS frequent"),
        )
        .selectExpr(
            "scorer_name", "n_failures", "inline(frequent) AS (rationale, approx_count)"
        )
        .filter(F.col("approx_count") >= F.col("n_failures") * min_share)
        .select("scorer_name", "rationale", "n_failures", "approx_count")
    )
