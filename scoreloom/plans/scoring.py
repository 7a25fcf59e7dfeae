"""Plans for scoring recorded answers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.redaction import MAX_STORED_CHARS
from scoreloom.functions.text import location_key
from scoreloom.operators.gates import DEFAULT_GATES, QualityGates
from scoreloom.operators.payloads import decode, deduplicate_traces, with_payloads
from scoreloom.operators.scorers import (
    cost,
    custom,
    facts,
    judges,
    latency,
    suite,
    tools,
)
from scoreloom.plans.inputs import (
    read_replies_without_rationales,
    read_decoded_traces,
    read_answers_with_expectations,
    read_keys_with_expectations,
    read_matched_traces,
)
from scoreloom.sources.tables import Store


def expand_month_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Expand ranges like 'November to February' into individual months for each answer that contains one."""
    return facts.extract_month_ranges(read_decoded_traces(Store(spark, folder)))


def fact_coverage_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of expected facts found in each answer and list the missing ones."""
    coverage = facts.with_coverage(read_answers_with_expectations(Store(spark, folder)))
    return coverage.select("trace_id", "n_expected", "n_matched", "missed", "ratio")


def fact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each answer is grounded: it contains the expected facts, or declines a city without inventing data."""
    verdicts = facts.with_verdict(read_answers_with_expectations(Store(spark, folder)))
    return verdicts.selectExpr(
        "trace_id",
        "fact_rule AS rule",
        "fact_verdict AS verdict",
        "fact_rationale AS rationale",
    )


def tool_trace_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tools called in each trace."""
    return deduplicate_traces(
        tools.with_observed_tools(Store(spark, folder).read("traces"))
    ).selectExpr(
        "trace_id",
        "n_tool_spans",
        "tools",
        "tool_verdict AS value",
        "tool_rationale AS rationale",
    )


def latency_score(spark: SparkSession, folder: str) -> DataFrame:
    """Check each answer's self-reported latency against the latency budget."""
    return deduplicate_traces(
        latency.with_latency_score(read_decoded_traces(Store(spark, folder)))
    ).selectExpr(
        "trace_id",
        "scored_latency_ms AS latency_ms",
        "within_budget",
        "latency_error AS error",
    )


def resolve_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each trace's token counts from the preferred of its two usage sources."""
    usage = deduplicate_traces(
        cost.with_resolved_usage(read_decoded_traces(Store(spark, folder)))
    )
    return usage.select("trace_id", "resolved.*")


def token_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each answer's estimated cost and the basis for the estimate."""
    store = Store(spark, folder)
    usage = deduplicate_traces(cost.with_resolved_usage(read_decoded_traces(store)))
    return cost.with_cost(
        cost.with_prices(usage, store.read("agent_configs"))
    ).selectExpr(
        "trace_id",
        "agent_name",
        "resolved.usage_source",
        "cost_basis AS basis",
        "cost_usd AS estimated_cost_usd",
    )


def explain_scores(
    spark: SparkSession, folder: str, gates: QualityGates = DEFAULT_GATES
) -> DataFrame:
    """Return each answer's latency and cost rationales, which cite the budget, prices and token usage source."""
    store = Store(spark, folder)
    usage = deduplicate_traces(cost.with_resolved_usage(read_decoded_traces(store)))
    costs = cost.with_cost(cost.with_prices(usage, store.read("agent_configs")))
    return latency.with_latency_score(costs, gates.max_p90_latency_ms).select(
        "trace_id", "latency_rationale", "cost_rationale"
    )


def judge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build a prompt for each answer and judge, or an automatic verdict where no judge call is needed."""
    return judges.judge_requests(
        read_answers_with_expectations(Store(spark, folder))
    ).select(
        "trace_id", "judge", "question", "answer", "n_facts", "auto_value", "prompt"
    )


def judge_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Combine automatic verdicts and recorded replies into one verdict per answer and judge."""
    store = Store(spark, folder)
    return judges.unpivot_judgements(
        judges.with_judgements(
            read_keys_with_expectations(store), read_replies_without_rationales(store)
        )
    )


def judge_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending requests per run and judge. A pending verdict cannot cause an answer to fail."""
    store = Store(spark, folder)
    pending = judges.get_pending_requests(
        judges.judge_requests(read_answers_with_expectations(store)),
        store.read("judge_replies"),
    )
    return pending.groupBy("run_id", "judge").agg(F.expr("count(*) AS n_open"))


def score_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full scorer suite on every answer and return the feedback in long format."""
    store = Store(spark, folder)
    context = suite.with_context(
        read_keys_with_expectations(store),
        store.read("agent_configs"),
        read_replies_without_rationales(store),
    )
    return suite.typed_scores(
        suite.with_feedback(with_payloads(context, store.read("traces")))
    )


@custom.python_scorer
def answer_size(outputs: dict) -> list[custom.Feedback]:
    """Report the answer's length and whether it fits in the history without truncation. Raise if it is missing."""
    n_chars = len(outputs["response"])
    return [
        custom.Feedback(n_chars, "answer_chars"),
        custom.Feedback("yes" if n_chars <= MAX_STORED_CHARS else "no", "answer_fits"),
    ]


@custom.column_scorer
def names_locations(outputs: Column, expectations: Column) -> Column:
    """Check whether the answer mentions every location that the example asks about."""
    answer = F.lower(F.coalesce(outputs["response"], F.lit("")))
    has_missing_location = F.exists(
        expectations["locations"],
        lambda location: ~answer.contains(location_key(location)),
    )
    return F.when(has_missing_location, "no").otherwise("yes")


def custom_scorers(
    spark: SparkSession,
    folder: str,
    scorers: Sequence[custom.Scorer] = (answer_size, names_locations),
) -> DataFrame:
    """Apply user-defined scorers to every answer and return their feedback."""
    answers = decode(read_matched_traces(Store(spark, folder)))
    return answers.select(
        "trace_id", F.inline(custom.apply_scorers(answers, scorers))
    ).selectExpr("trace_id", "scorer_name", "value", "value IS NULL AS is_error")
