"""Quality gates on run summaries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numbers import nan_to_null


@dataclass(frozen=True)
class QualityGates:
    """Thresholds that a run must meet. A metric that is missing or equals its threshold is not a violation."""

    min_pass_rate: float = 0.90
    max_p90_latency_ms: float = 6000.0
    max_avg_cost_usd: float = 0.02

    def breaches(self) -> dict[str, Column]:
        """Return each gate's violation predicate, in reporting order; it evaluates to null for a missing metric."""
        return {
            "pass_rate": nan_to_null("overall_pass_rate") < self.min_pass_rate,
            "p90_latency": nan_to_null("p90_latency_ms") > self.max_p90_latency_ms,
            "avg_cost": nan_to_null("avg_cost_usd") > self.max_avg_cost_usd,
        }

    def complaints(self) -> dict[str, Column]:
        """Return each gate's violation message."""
        return {
            "pass_rate": F.format_string(
                f"pass_rate %.2f%% < required {self.min_pass_rate * 100:.2f}%%",
                F.expr("overall_pass_rate * 100"),
            ),
            "p90_latency": F.format_string(
                f"p90 latency %.0fms > budget {self.max_p90_latency_ms:.0f}ms",
                "p90_latency_ms",
            ),
            "avg_cost": F.format_string(
                f"avg cost $%.4f > budget ${self.max_avg_cost_usd:.4f}", "avg_cost_usd"
            ),
        }


DEFAULT_GATES = QualityGates()


def check_gates(runs: DataFrame, gates: QualityGates = DEFAULT_GATES) -> DataFrame:
    """Add each run's `violations`, a `passed` flag and a `message` with one line per violation."""
    predicates = gates.breaches()
    messages = gates.complaints()
    violations = F.array_compact(
        F.array(
            *(F.when(is_violated, gate) for gate, is_violated in predicates.items())
        )
    )
    summary = F.concat_ws(
        "\n",
        *(
            F.when(is_violated, messages[gate])
            for gate, is_violated in predicates.items()
        ),
    )
    return runs.withColumn("violations", violations).withColumns(
        {"passed": F.size("violations") == 0, "message": F.nullif(summary, F.lit(""))}
    )
