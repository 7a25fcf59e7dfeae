"""Two-sigma alerts on the stream of run summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.dates import utc_date
from scoreloom.operators.monitoring import deviation
from scoreloom.operators.monitoring.latest import latest_first_order
from scoreloom.operators.skew import top_n_per_group, lookup
from scoreloom.schemas import TableSpec
from scoreloom.session import held
from scoreloom.sources.tables import Store, Table
from scoreloom.streaming.runner import Pace, start

SEEN_RUNS = TableSpec(
    "seen_runs",
    """run_id string NOT NULL, agent_name string, started_at timestamp, overall_pass_rate double,
    p90_latency_ms double, avg_cost_usd double, day date""",
    partition="day",
    dated_by="started_at",
    log_key=("run_id",),
)
# Index of the days on which each agent had runs, used to prune partitions when reading baselines.
AGENT_DAYS = TableSpec(
    "agent_days",
    "agent_name string NOT NULL, day date NOT NULL",
    sort_by=("agent_name",),
)
ALERTS = TableSpec(
    "deviation_alerts",
    """run_id string NOT NULL, metric string NOT NULL, agent_name string, started_at timestamp, value double,
    baseline_mean double, direction string, month date""",
    partition="month",
    dated_by="started_at",
    monthly=True,
    log_key=("run_id", "metric"),
)


def raise_deviation_alerts(
    source: Store, output: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Incrementally maintain two-sigma alerts for all runs received so far in `deviation_alerts`.

    A late-arriving run changes the baselines of subsequent runs, so each agent's alerts are recomputed from
    its earliest run in the batch, which may add or retract alerts. A redelivered run, for example after a
    resumed sync, replaces its previous version.
    """
    seen_runs, agent_days, alerts = (
        output.table(spec).prepare() for spec in (SEEN_RUNS, AGENT_DAYS, ALERTS)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest_versions = top_n_per_group(batch, ["run_id"], [F.desc("written_at")])
        with held(deviation.select_monitored_metrics(latest_versions)) as batch_runs:
            seen_runs.log_changes(batch_runs, batch_id)
            days = batch_runs.select(
                "agent_name", utc_date("started_at").alias("day")
            ).distinct()
            agent_days.append_new(days, days.columns)
            earliest_starts = batch_runs.groupBy("agent_name").agg(
                F.min("started_at").alias("since")
            )
            with held(
                _read_runs_with_baselines(seen_runs, agent_days.read(), earliest_starts)
            ) as runs:
                affected_runs = runs.filter("started_at >= since").select(
                    "run_id", "started_at"
                )
                recomputed = deviation.alerts(deviation.rolling_deviation(runs)).join(
                    affected_runs, "run_id", "left_semi"
                )
                existing = alerts.read(alerts.partitions_of(affected_runs)).join(
                    affected_runs, "run_id", "left_semi"
                )
                alerts.log_changes(_diff_alerts(existing, recomputed), batch_id)

    runs = source.table("eval_runs").read_stream(pace.files_per_batch)
    stream_df = runs.selectExpr(
        "run_id",
        "agent_name",
        "started_at",
        *deviation.METRICS,
        "_metadata.file_modification_time AS written_at"
    )
    return start(
        "raise_deviation_alerts",
        stream_df,
        process_batch,
        output,
        pace,
        [seen_runs, alerts],
    )


def _read_runs_with_baselines(
    seen_runs: Table, agent_days: DataFrame, earliest_starts: DataFrame
) -> DataFrame:
    """Read each agent's runs starting at or after `since`, plus the preceding runs that form their baseline.

    Only partitions that can contain these runs are read, avoiding a full scan for new or long-inactive agents.
    """
    days = lookup(agent_days, earliest_starts, ["agent_name"], "inner")
    is_earlier = F.col("day") < utc_date("since")
    earlier_days = top_n_per_group(
        days.filter(is_earlier),
        ["agent_name"],
        [F.desc("day")],
        deviation.BASELINE_RUNS,
    )
    partitions = (
        days.filter(~is_earlier)
        .unionByName(earlier_days)
        .select("day")
        .distinct()
        .collect()
    )
    runs = lookup(
        seen_runs.read([row.day for row in partitions]),
        earliest_starts,
        ["agent_name"],
        "inner",
    )
    baseline_runs = top_n_per_group(
        runs.filter("started_at < since"),
        ["agent_name"],
        latest_first_order(),
        deviation.BASELINE_RUNS,
    )
    return runs.filter("started_at >= since").unionByName(baseline_runs)


def _diff_alerts(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return new and changed alerts, plus tombstones for existing alerts that no longer apply."""
    old, new = (
        df.select(*ALERTS.log_key, F.struct(*recomputed.columns).alias(name))
        for name, df in {"old": existing, "new": recomputed}.items()
    )
    changed = old.join(new, list(ALERTS.log_key), "full").filter(
        "old IS DISTINCT FROM new"
    )
    return changed.selectExpr(
        "inline(array(coalesce(new, old)))", "new IS NULL AS withdrawn"
    )
