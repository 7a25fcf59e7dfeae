"""Token usage and cost of an answer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numbers import format_decimal_sql
from scoreloom.operators.agents import with_config
from scoreloom.operators.feedback import COST_SCORER, feedback_entry
from scoreloom.operators.payloads import TOKEN_COUNTS
from scoreloom.operators.steps import Steps, with_steps

PRICE_COLUMNS = ("input_usd_per_1m", "output_usd_per_1m")


def with_resolved_usage(decoded: DataFrame) -> DataFrame:
    """Add a `resolved` struct of token counts, `usage_source` and `exact_cost_usd`; null if no counts are usable.

    Tracer counts take precedence, with missing values filled from the payload. Tracers sometimes report a
    nonzero total with no input or output tokens; such usage is invalid and is ignored along with its cost.
    """
    return with_steps(decoded, usage_steps())


def usage_steps() -> Steps:
    """Return the projection steps for `with_resolved_usage`."""
    has_trace_usage = F.expr(
        """coalesce(token_usage.input_tokens, 0) != 0 OR coalesce(token_usage.output_tokens, 0) != 0
        OR coalesce(token_usage.total_tokens, token_usage.input_tokens, token_usage.output_tokens) = 0"""
    )
    counts_sql = ", ".join(
        f"coalesce(token_usage.{name}, IF(input_tokens != 0, {name}, NULL)) AS {name}"
        for name in TOKEN_COUNTS
    )
    trace_usage = F.expr(
        f"struct({counts_sql}, 'trace_exact' AS usage_source, nanvl(total_cost_usd, NULL) AS exact_cost_usd)"
    )
    payload_usage = F.struct(
        *TOKEN_COUNTS,
        F.expr(
            "coalesce(usage_source, 'endpoint_reported_or_estimated') AS usage_source"
        ),
        F.expr("CAST(NULL AS double) AS exact_cost_usd"),
    )
    return [
        {
            "resolved": F.when(has_trace_usage, trace_usage).when(
                F.expr("input_tokens != 0"), payload_usage
            )
        }
    ]


def compute_token_cost(input_tokens: str, output_tokens: str) -> Column:
    """Compute the USD cost of the given token count columns using the row's `PRICE_COLUMNS`."""
    return F.expr(
        f"nanvl({input_tokens} * input_usd_per_1m + {output_tokens} * output_usd_per_1m, NULL) / 1000000"
    )


def with_prices(
    df: DataFrame, configs: DataFrame, agent: str = "agent_name"
) -> DataFrame:
    """Add `PRICE_COLUMNS` and a human-readable `pricing` string for the agent in the column named by `agent`."""
    input_price, output_price = (
        f"coalesce({format_decimal_sql(price)}, string({price}))"
        for price in PRICE_COLUMNS
    )
    pricing = (
        f"concat('$', {input_price}, '/1M in, $', {output_price}, '/1M out') AS pricing"
    )
    return with_config(df, configs, *PRICE_COLUMNS, pricing, agent=agent)


def with_cost(resolved: DataFrame) -> DataFrame:
    """Add `cost_usd`, `cost_basis` and `cost_rationale` to rows with prices.

    Uses the cost reported by the tracer if available, and otherwise computes it from the token counts.
    """
    return with_steps(resolved, cost_steps())


def cost_steps() -> Steps:
    """Return the projection steps for `with_cost`."""
    cost = F.coalesce(
        "resolved.exact_cost_usd",
        compute_token_cost("resolved.input_tokens", "resolved.output_tokens"),
    )
    basis = F.expr("""CASE
            WHEN resolved IS NULL THEN 'no_usage'
            WHEN resolved.exact_cost_usd IS NOT NULL THEN 'exact'
            WHEN cost_usd IS NOT NULL THEN 'priced'
            ELSE 'insufficient'
        END""")
    rationale = F.expr("""CASE cost_basis
            WHEN 'exact' THEN 'Exact cost reported by trace.'
            WHEN 'priced' THEN concat(
                'Computed from ', resolved.usage_source, ' token counts using configured pricing (', pricing, ').')
            WHEN 'insufficient' THEN 'Insufficient data to compute cost.'
            ELSE 'No token usage available from trace or endpoint response.'
        END""")
    return [
        {"cost_usd": F.bround(cost, 8)},
        {"cost_basis": basis},
        {"cost_rationale": rationale},
    ]


def feedback() -> list[Column]:
    """Return the feedback entries for a `with_cost` row. Missing usage yields one error entry, on `total_tokens`."""
    return [
        *(
            feedback_entry(
                name, f"resolved.{name}", only_if=f"resolved.{name} IS NOT NULL"
            )
            for name in TOKEN_COUNTS
        ),
        feedback_entry("total_tokens", "NULL", "cost_rationale", "resolved IS NULL"),
        feedback_entry(
            COST_SCORER, "cost_usd", "cost_rationale", only_if="resolved IS NOT NULL"
        ),
        feedback_entry(
            "token_usage_source",
            "resolved.usage_source",
            only_if="resolved IS NOT NULL",
        ),
    ]
