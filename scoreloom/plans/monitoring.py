"""Reports on the evaluation history, for dashboards and troubleshooting."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import calls, gates
from scoreloom.operators.monitoring import (
    causes,
    examples,
    health,
    latest,
    releases,
    sketches,
    trends,
)
from scoreloom.operators.monitoring import deviation as two_sigma
from scoreloom.operators.scorers.facts import with_coverage
from scoreloom.plans.inputs import read_answers_with_expectations, paired
from scoreloom.sources.tables import Store


def quality_gates(
    spark: SparkSession, folder: str, limits: gates.QualityGates = gates.DEFAULT_GATES
) -> DataFrame:
    """Return the quality gate violations for each stored run."""
    gate_results = gates.check_gates(Store(spark, folder).read("eval_runs"), limits)
    return gate_results.select(
        "run_id", "agent_name", "violations", "passed", "message"
    )


def run_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return all runs in chronological order with pass rate, latency and cost."""
    return trends.run_trend(Store(spark, folder).read("eval_runs"))


def agent_latency_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return a time series of latency percentiles, token usage and cost for each agent."""
    return trends.agent_trend(Store(spark, folder).read("eval_runs"))


def scorer_pass_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's pass rate per run."""
    store = Store(spark, folder)
    return trends.scorer_pass_rates(
        store.read("eval_scores_long"), store.read("eval_runs")
    )


def coverage_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly fact-coverage ratio and flag drops relative to the previous four weeks."""
    return trends.coverage_drift(Store(spark, folder).read("eval_scores_long"))


def spend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly evaluation spend per agent and owner, both as recorded and at current prices."""
    store = Store(spark, folder)
    return trends.spend_report(
        store.read("eval_results"),
        store.read("agent_configs"),
        store.read("agent_registry"),
    )


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary metrics for the latest run."""
    return latest.latest_run(Store(spark, folder).read("eval_runs"))


def category_breakdown_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the latest run by test category, worst first."""
    return latest.category_breakdown(_latest_results(Store(spark, folder)))


def failing_examples_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest run's failing examples with their requests and responses."""
    return latest.failing_examples(_latest_results(Store(spark, folder)))


def category_breakdown_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each agent's latest run by test category."""
    store = Store(spark, folder)
    return latest.category_breakdown_per_agent(
        store.read("eval_runs"), store.read("eval_results")
    )


def deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each agent's latest run is more than two standard deviations from its previous five runs."""
    return two_sigma.compute_latest_deviation(Store(spark, folder).read("eval_runs"))


def rolling_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the two-sigma check to every run, using a rolling window of the five preceding runs."""
    return two_sigma.rolling_deviation(Store(spark, folder).read("eval_runs")).drop(
        "started_at"
    )


def gate_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group each agent's consecutive gate failures into incidents, with their length and recovery."""
    return releases.gate_incidents(Store(spark, folder).read("eval_runs"))


def release_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each code revision's pass rate with the previous revision's and flag significant drops."""
    return releases.release_comparison(Store(spark, folder).read("eval_runs"))


def example_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find examples that passed in their previous run and now fail."""
    store = Store(spark, folder)
    return examples.find_regressions(
        store.read("eval_runs"),
        store.read("eval_results"),
        store.read("eval_scores_long"),
    )


def flaky_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Find examples that both pass and fail under the same code revision."""
    store = Store(spark, folder)
    return examples.find_flaky_examples(
        store.read("eval_runs"), store.read("eval_results")
    )


def example_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the long-format scores to one row per run and example."""
    return examples.build_scorecard(Store(spark, folder).read("eval_scores_long"))


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the scorers responsible for each agent's failures."""
    return causes.failure_causes(Store(spark, folder).read("eval_scores_long"))


def scorer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute chance-corrected agreement for each pair of scorers."""
    return causes.scorer_agreement(Store(spark, folder).read("eval_scores_long"))


def missed_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten expected facts that each agent omits most often."""
    return causes.missed_facts(
        with_coverage(read_answers_with_expectations(Store(spark, folder)))
    )


def tool_selection_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often instrumented agents called the expected tools."""
    store = Store(spark, folder)
    return causes.tool_selection_accuracy(
        paired(store, causes.instrumented_traces(store.read("traces")))
    )


def throttling_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how missing answers and latency budget violations correlate with rate limiting."""
    store = Store(spark, folder)
    return health.throttling_impact(
        calls.call_outcomes(store.read("endpoint_calls")), store.read("tracking_runs")
    )


def scorer_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs whose pass rate is unreliable because of a judge or endpoint outage."""
    store = Store(spark, folder)
    return health.scorer_outages(
        store.read("eval_scores_long"), store.read("eval_runs")
    )


def history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find partially written, orphaned and duplicate runs in the three history tables."""
    store = Store(spark, folder)
    return health.history_audit(
        store.read("eval_runs"),
        store.read("eval_results"),
        store.read("eval_scores_long"),
    )


def sync_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count each agent's runs that are synced, stuck, never synced or present only in the history."""
    store = Store(spark, folder)
    return health.sync_status(store.read("tracking_runs"), store.read("eval_runs"))


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate latency percentiles across runs: per agent and month, per agent and overall."""
    return sketches.latency_percentiles(Store(spark, folder).read("eval_results"))


def approx_answer_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of examples and answers per agent and month."""
    return sketches.approx_answer_cardinality(Store(spark, folder).read("eval_results"))


def frequent_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scorer's most frequent failure rationales."""
    return sketches.frequent_failure_reasons(
        Store(spark, folder).read("eval_scores_long")
    )


def _latest_results(store: Store) -> DataFrame:
    return latest.get_latest_run_results(
        store.read("eval_runs"), store.read("eval_results")
    )
