"""The standard scorer suite: five code-based scorers and six judges, applied in one pass over the answers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.feedback import COST_SCORER, explode_feedback
from scoreloom.operators.gates import DEFAULT_GATES, QualityGates
from scoreloom.operators.payloads import TOKEN_COUNTS
from scoreloom.operators.scorers import cost, custom, facts, judges, latency, tools
from scoreloom.operators.steps import with_steps

NUMERIC_SCORERS = ("tool_fact_coverage_ratio", "latency_ms", *TOKEN_COUNTS, COST_SCORER)


def with_context(
    answers: DataFrame, configs: DataFrame, replies: DataFrame
) -> DataFrame:
    """Join the prices and judge verdicts required by the suite.

    Only the keys and expectations of the paired answers are needed, so the answer text can be left out of the joins.
    """
    return judges.with_judgements(
        cost.with_prices(answers, configs, "answer_agent"), replies
    )


def with_code_scores(
    answers: DataFrame, gates: QualityGates = DEFAULT_GATES
) -> DataFrame:
    """Add all code-based scorer columns to paired, decoded answers that have expectations and prices."""
    pricing_steps = cost.usage_steps() + cost.cost_steps()
    return with_steps(
        answers,
        facts.steps(),
        tools.steps(),
        latency.steps(gates.max_p90_latency_ms),
        pricing_steps,
    )


def with_feedback(
    answers: DataFrame,
    gates: QualityGates = DEFAULT_GATES,
    extra_scorers: Sequence[custom.Scorer] = (),
) -> DataFrame:
    """Add a `feedback` array from the standard and extra scorers to decoded answers enriched by `with_context`."""
    standard_feedback = F.array(
        *(
            entry
            for scorer in (facts, tools, latency, cost, judges)
            for entry in scorer.feedback()
        )
    )
    feedback = (
        F.concat(standard_feedback, custom.apply_scorers(answers, extra_scorers))
        if extra_scorers
        else standard_feedback
    )
    return with_code_scores(answers, gates).withColumn("feedback", feedback)


def typed_scores(scored_answers: DataFrame) -> DataFrame:
    """Return the suite's feedback in long format, with labels in `value` and measurements in `numeric_value`."""
    is_numeric = f"scorer_name IN {NUMERIC_SCORERS}"
    return explode_feedback(scored_answers).selectExpr(
        "trace_id",
        "scorer_name",
        f"IF({is_numeric}, NULL, value) AS value",
        f"IF({is_numeric}, try_cast(value AS double), NULL) AS numeric_value",
        "pass_fail",
    )
