"""Conversion of answer feedback into long-format score rows and overall results.

An answer's `feedback` is an array of (scorer_name, value, rationale), whether it was logged on the trace or
computed by the scorers. A null value indicates a scorer error; a null element indicates an absent score.
Storing it as an array allows the overall verdict to be computed per row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import verdicts
from scoreloom.functions.numbers import decimal_number

COST_SCORER = "estimated_cost_usd"


def feedback_entry(
    scorer: str, value_sql: str, rationale_sql: str = "NULL", only_if: str = "true"
) -> Column:
    """Build a feedback array element from SQL expressions; null unless `only_if` is true."""
    return F.expr(f"""IF({only_if}, struct(
            '{scorer}' AS scorer_name, CAST({value_sql} AS string) AS value, CAST({rationale_sql} AS string) AS rationale
        ), NULL)""")


def with_logged_feedback(traces: DataFrame) -> DataFrame:
    """Convert each trace's `assessments` to `feedback`. Assessments without feedback are expectations, not scores."""
    logged_feedback = F.expr(
        """transform(assessments, logged -> IF(logged.feedback IS NULL, NULL, struct(
            logged.assessment_name AS scorer_name, logged.feedback.value AS value, logged.rationale AS rationale)))"""
    )
    return traces.withColumn("feedback", logged_feedback).drop("assessments")


def explode_feedback(answers: DataFrame) -> DataFrame:
    """Return one row per non-null feedback entry, with its `position`, `numeric_value` and `pass_fail`."""
    value = F.col("value")
    return (
        answers.selectExpr("*", "posexplode_outer(feedback) AS (position, _score)")
        .filter("_score IS NOT NULL")
        .selectExpr("* EXCEPT (feedback, _score)", "_score.*")
        .withColumns(
            {
                "numeric_value": decimal_number(value),
                "pass_fail": verdicts.pass_fail(value),
            }
        )
    )


def with_overall_result(answers: DataFrame) -> DataFrame:
    """Add `overall_pass` (false if any verdict fails, null if there are none) and the last cost estimate."""
    cost = F.expr(
        f"try_element_at(filter(feedback, score -> score.scorer_name = '{COST_SCORER}'), -1).value"
    )
    return answers.withColumns(
        {
            "overall_pass": F.array_min(F.transform("feedback.value", verdicts.passed)),
            "estimated_cost_usd": decimal_number(cost),
        }
    )


def with_failed_and_errored_scorers(answers: DataFrame) -> DataFrame:
    """Add the sorted names of each answer's `failed_scorers` and `errored_scorers`."""
    failed = F.filter("feedback", lambda score: ~verdicts.passed(score["value"]))
    errored = F.expr(
        "filter(feedback, score -> score IS NOT NULL AND score.value IS NULL)"
    )
    return answers.withColumns(
        {
            "failed_scorers": F.sort_array(failed["scorer_name"]),
            "errored_scorers": F.sort_array(errored["scorer_name"]),
        }
    )


def scorer_means(scores: DataFrame) -> DataFrame:
    """Compute feedback and error counts, mean value and pass rate per run and named scorer."""
    return (
        scores.filter("scorer_name IS NOT NULL")
        .groupBy("run_id", "scorer_name")
        .agg(
            F.expr("count(*) AS n_feedback"),
            F.expr("count_if(value IS NULL) AS n_errors"),
            F.expr("avg(numeric_value) AS mean_value"),
            F.expr(
                "try_divide(count_if(pass_fail = 'pass'), count(pass_fail)) AS pass_rate"
            ),
        )
    )
