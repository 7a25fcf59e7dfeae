"""Quality gate incidents and regressions between an agent's code revisions, excluding dry runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.names import DRY_RUN_NOTE
from scoreloom.operators.gates import DEFAULT_GATES, QualityGates
from scoreloom.operators.monitoring.trends import RUN_ORDER
from scoreloom.operators.skew import GroupOrdering


def filter_synced_non_dry_runs(runs: DataFrame) -> DataFrame:
    """Return fully synced runs, excluding dry runs."""
    return runs.filter(
        f"status = 'SUCCESS' AND notes IS DISTINCT FROM '{DRY_RUN_NOTE}'"
    )


def gate_incidents(runs: DataFrame, gates: QualityGates = DEFAULT_GATES) -> DataFrame:
    """Return one row per sequence of an agent's consecutive runs that violate a quality gate.

    This is a gaps-and-islands query. An incident's runs and the passing run that ends it are all preceded by
    the same number of passing runs, so grouping by that count yields the incident together with its recovery.
    """
    breaches = gates.breaches()
    gate_names = sorted(breaches)
    flagged_runs = (
        filter_synced_non_dry_runs(runs)
        .select(
            "agent_name",
            *RUN_ORDER,
            *(is_breached.alias(gate) for gate, is_breached in breaches.items()),
        )
        .withColumn("clean", F.expr(f"IF({' OR '.join(gate_names)}, 0, 1)"))
    )
    return (
        GroupOrdering(["agent_name"], RUN_ORDER)
        .running_total(flagged_runs, F.col("clean"), "clean_so_far")
        .groupBy("agent_name", F.expr("clean_so_far - clean AS clean_before"))
        .agg(
            F.min(F.struct(*RUN_ORDER)).alias("opening"),
            F.expr("count_if(clean = 0) AS n_runs"),
            F.array_compact(
                F.array(*(F.when(F.bool_or(gate), gate) for gate in gate_names))
            ).alias("gates"),
            F.expr("max(IF(clean = 1, started_at, NULL)) AS recovered_at"),
        )
        .filter("n_runs > 0")
        .selectExpr(
            "opening.run_id AS first_run_id",
            "agent_name",
            "opening.started_at AS opened_at",
            "n_runs",
            "gates",
            "recovered_at",
        )
    )


def release_comparison(runs: DataFrame, z_threshold: float = -2.0) -> DataFrame:
    """Compare each code revision's pass rate with the agent's previous revision using a two-proportion z-test."""
    releases = (
        filter_synced_non_dry_runs(runs)
        .filter("git_sha IS NOT NULL")
        .groupBy("agent_name", "git_sha")
        .agg(
            F.expr("min(started_at) AS first_seen"),
            F.expr("coalesce(sum(num_passed), 0) AS n_passed"),
            F.expr(
                "coalesce(sum(num_passed), 0) + coalesce(sum(num_failed), 0) AS n_judged"
            ),
        )
        .filter("n_judged > 0")
        .withColumn("pass_rate", F.expr("n_passed / n_judged"))
    )
    release_stats = F.struct("git_sha", "n_passed", "n_judged", "pass_rate")
    z_score = F.expr("""try_divide(
            pass_rate - previous.pass_rate,
            sqrt(pooled * (1 - pooled) * (1 / n_judged + 1 / previous.n_judged)))""")
    return (
        GroupOrdering(["agent_name"], ["first_seen", "git_sha"], runs)
        .looking_back(
            releases, 1, lambda window: {"previous": F.lag(release_stats).over(window)}
        )
        .withColumn(
            "pooled",
            F.expr("(n_passed + previous.n_passed) / (n_judged + previous.n_judged)"),
        )
        .select(
            *releases.columns,
            F.expr("previous.git_sha AS previous_sha"),
            z_score.alias("z_score"),
        )
        .withColumn(
            "regressed", F.coalesce(F.col("z_score") < z_threshold, F.lit(False))
        )
    )
