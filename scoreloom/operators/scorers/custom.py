"""Scorers supplied by the caller.

A scorer is a function whose parameters name what it wants to see of an answer: any of `inputs`, `outputs`,
`expectations` and `trace`. Written on columns it runs inside the JVM:

    @column_scorer
    def is_brief(outputs):
        return F.length(outputs["response"]) <= 280

Written in plain Python it gets dicts:

    @python_scorer
    def sentences(outputs):
        return Feedback(float(outputs["response"].count(".")), rationale="Counted by full stops.")

Either way, a failure on one answer becomes one error row for that answer, under the scorer's name.
"""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass, is_dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scoreloom import schemas
from scoreloom.operators.expectations import EXPECTATION_COLUMNS
from scoreloom.operators.payloads import TOKEN_COUNTS
from scoreloom.operators.rowwise import format_error

# Takes the answers and their four views by name; returns a list column of feedback.
Scorer = Callable[[DataFrame, dict[str, Column]], Column]


@dataclass(frozen=True)
class Feedback:
    """One result of a scorer, which may also return a bare value or a list. The name defaults to its own."""

    value: Any
    name: str | None = None
    rationale: Any = None


def column_scorer(function: Callable[..., Any]) -> Scorer:
    """Make a scorer of a function from struct columns to built-in expressions. Python code needs `python_scorer`."""

    def as_list(results: list[Feedback]) -> Column:
        entries = [
            F.struct(
                F.lit(result.name or function.__name__).alias("scorer_name"),
                F.lit(result.value).cast("string").alias("value"),
                F.lit(result.rationale).cast("string").alias("rationale"),
            )
            for result in results
        ]
        return F.array(*entries).cast(schemas.FEEDBACK)

    def scorer(answers: DataFrame, views: dict[str, Column]) -> Column:
        arguments = _select_scorer_inputs(function, views)
        try:
            feedback = _null_on_error(as_list(_as_feedback(function(*arguments))))
            # Using it as a filter reveals unknown fields, and aggregates or windows, which are no scores of one answer.
            answers.where(feedback.isNull())
        except Exception as error:
            return as_list(
                [Feedback(None, rationale=format_error(error).partition("\n")[0])]
            )
        return F.coalesce(
            feedback,
            as_list([Feedback(None, rationale="The scorer failed on this answer.")]),
        )

    return scorer


def python_scorer(function: Callable[..., Any]) -> Scorer:
    """Make a scorer of a function from dicts to values. Only the views it names are sent to Python."""

    def score_one(arguments: dict) -> list[tuple]:
        try:
            return [
                (
                    str(result.name or function.__name__),
                    _as_text(result.value),
                    _as_text(result.rationale),
                )
                for result in _as_feedback(function(**arguments))
            ]
        except Exception as error:
            return [(function.__name__, None, format_error(error))]

    def scorer(_: DataFrame, views: dict[str, Column]) -> Column:
        feedback_type = to_arrow_type(DataType.fromDDL(schemas.FEEDBACK))

        @F.arrow_udf(schemas.FEEDBACK)
        def score_batch(answers: pa.Array) -> pa.Array:
            return pa.array(
                [score_one(answer) for answer in answers.to_pylist()], feedback_type
            )

        return score_batch(F.struct(*_select_scorer_inputs(function, views)))

    return scorer


def apply_scorers(answers: DataFrame, scorers: Sequence[Scorer]) -> Column:
    """The feedback of all these scorers on paired, decoded answers, as one list.

    `expectations` holds the fields of the example's spec, and its expected facts if the answers have them.
    """
    facts = [name for name in EXPECTATION_COLUMNS if name in answers.columns]
    views = {
        "inputs": F.struct("messages"),
        "outputs": F.struct(
            F.expr("answer AS response"),
            F.expr("reported_latency_ms AS latency_ms"),
            F.struct(*TOKEN_COUNTS).alias("usage"),
            "usage_source",
        ),
        "expectations": F.struct("spec.*", *facts),
        "trace": F.struct(
            "trace_id", "execution_duration", "token_usage", "total_cost_usd", "spans"
        ),
    }
    return F.concat(
        F.array().cast(schemas.FEEDBACK),
        *(scorer(answers, views) for scorer in scorers),
    )


def _null_on_error(feedback: Column) -> Column:
    """Spark has no general `try`, but `try_to_binary` also absorbs any error in computing its argument.

    The lambda and its condition keep the optimiser from computing parts of the feedback outside of that guard.
    """

    def guarded(always: Column) -> Column:
        return F.try_to_binary(F.to_json(F.when(always, feedback)), F.lit("utf-8"))

    return F.from_json(
        F.transform(F.array(F.lit(True)), guarded)[0].cast("string"), schemas.FEEDBACK
    )


def _select_scorer_inputs(
    function: Callable[..., Any], views: dict[str, Column]
) -> list[Column]:
    wanted = list(inspect.signature(function).parameters)
    if not wanted or not views.keys() >= set(wanted):
        raise TypeError(
            f"The parameters of {function.__name__} must be some of: {', '.join(views)}."
        )
    return [views[name].alias(name) for name in wanted]


def _as_feedback(returned: Any) -> list[Feedback]:
    results = returned if isinstance(returned, list | tuple) else [returned]
    # Told by shape, not by class: a task may hold both a shipped and an installed copy of `Feedback`.
    return [
        (
            result
            if is_dataclass(result) and hasattr(result, "rationale")
            else Feedback(result)
        )
        for result in results
    ]


def _as_text(value: Any) -> str | None:
    return None if value is None else str(value)
