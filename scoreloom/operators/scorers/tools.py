"""Scorer that reports which tools were called in a trace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.feedback import feedback_entry
from scoreloom.operators.steps import Steps, with_steps


def with_observed_tools(traces: DataFrame) -> DataFrame:
    """Add `n_tool_spans`, the distinct tool names in `tools`, `tool_verdict` and `tool_rationale`.

    The verdict is always 'yes' because most agents are not instrumented and must not fail for missing spans.
    """
    return with_steps(traces, steps())


def steps() -> Steps:
    """Return the projection steps for `with_observed_tools`."""
    rationale = F.expr(
        """IF(size(tools) > 0,
            concat('Tools observed in trace: ', array_join(tools, ', '), '.'),
            'The trace shows no named tool calls; the agent may not be instrumented.')"""
    )
    return [
        {
            "_fired": F.expr(
                "coalesce(filter(spans, span -> span.span_type = 'TOOL').name, array())"
            )
        },
        {
            "n_tool_spans": F.size("_fired"),
            "tools": F.expr("sort_array(array_distinct(array_compact(_fired)))"),
        },
        {"tool_verdict": F.lit("yes"), "tool_rationale": rationale},
    ]


def feedback() -> list[Column]:
    """Build feedback entries from the `with_observed_tools` columns."""
    return [feedback_entry("tool_trace_inspection", "tool_verdict", "tool_rationale")]
