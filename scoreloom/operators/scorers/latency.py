"""Scorer that compares an agent's reported latency with the latency budget."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.feedback import feedback_entry
from scoreloom.operators.gates import DEFAULT_GATES
from scoreloom.operators.steps import Steps, with_steps


def with_latency_score(
    decoded: DataFrame, budget_ms: float = DEFAULT_GATES.max_p90_latency_ms
) -> DataFrame:
    """Add `scored_latency_ms`, `within_budget` and a rationale, setting `latency_error` if latency is missing."""
    return with_steps(decoded, steps(budget_ms))


def steps(budget_ms: float) -> Steps:
    """Return the projection steps for `with_latency_score`."""
    latency_ms = F.col("reported_latency_ms")
    error = F.when(latency_ms.isNull(), "No latency captured.")
    # Adding zero turns a rounded -0 into 0.
    rationale = F.format_string(
        f"%.0fms observed vs {budget_ms:.0f}ms budget.", F.rint(latency_ms) + 0.0
    )
    return [
        {
            "scored_latency_ms": F.bround(latency_ms, 1),
            "within_budget": F.when(latency_ms <= budget_ms, "yes").when(
                latency_ms > budget_ms, "no"
            ),
            "latency_error": error,
            "latency_rationale": error.otherwise(rationale),
        }
    ]


def feedback() -> list[Column]:
    """Build feedback entries from the `with_latency_score` columns."""
    return [
        feedback_entry("latency_ms", "scored_latency_ms", "latency_error"),
        feedback_entry(
            "latency_within_budget",
            "within_budget",
            "latency_rationale",
            only_if="within_budget IS NOT NULL",
        ),
    ]
