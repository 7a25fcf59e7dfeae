"""Bootstrap confidence intervals for each agent's mean pass rate."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.operators.gates import DEFAULT_GATES
from scoreloom.operators.skew import GroupOrdering


def pass_rate_intervals(
    runs: DataFrame,
    min_pass_rate: float = DEFAULT_GATES.min_pass_rate,
    min_runs: int = 5,
    n_resamples: int = 2000,
    shard_size: int = 1000,
) -> DataFrame:
    """Compute the 95% percentile interval of each agent's mean pass rate and compare it with `min_pass_rate`.

    Each agent's histogram of pass rates is split into shards of `shard_size` distinct values. All its shards use the
    same seeded multinomial to allocate a resample's draws across shards, then each samples its own allocation.
    This is exactly equivalent to sampling with replacement, but no task needs more than one shard at a time.
    """
    rate_counts = (
        runs.where(
            "status = 'SUCCESS' AND overall_pass_rate IS NOT NULL AND NOT isnan(overall_pass_rate)"
        )
        .groupBy("agent_name", F.expr("overall_pass_rate AS rate"))
        .count()
    )
    agent_window = (
        Window.partitionBy("agent_name")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    shards = (
        GroupOrdering(["agent_name"], ["rate"], runs)
        .numbered(rate_counts)
        .groupBy("agent_name", F.expr(f"(position - 1) div {shard_size} AS shard"))
        .agg(
            F.expr("sort_array(collect_list(struct(rate, count))) AS histogram"),
            F.expr("sum(count) AS shard_runs"),
            F.expr("sum(rate * count) AS shard_sum"),
        )
        .withColumns(
            {
                "runs_per_shard": F.collect_list("shard_runs").over(agent_window),
                "n_runs": F.sum("shard_runs").over(agent_window),
                "total": F.sum("shard_sum").over(agent_window),
            }
        )
        .where(F.col("n_runs") >= min_runs)
        .repartition("agent_name", "shard")
    )

    @F.pandas_udf("array<double>")
    def compute_partial_sums(shard_rows: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [
                _bootstrap_shard(*shard, n_resamples)
                for shard in shard_rows.itertuples(index=False)
            ]
        )

    partial_sums = compute_partial_sums(
        F.struct(
            "agent_name", "shard", "runs_per_shard", "histogram.rate", "histogram.count"
        )
    )
    # Round to 12 decimals to remove floating-point summation error, which would put a constant rate of 0.9 below 0.9.
    bounds = F.expr(
        "transform(percentile(resampled_mean, array(0.025, 0.975)), bound -> bround(bound, 12))"
    )
    verdict = F.when(F.col("ci_low") >= min_pass_rate, "above").when(
        F.col("ci_high") < min_pass_rate, "below"
    )
    agent_columns = ["agent_name", "n_runs", "mean_pass_rate"]
    return (
        shards.withColumn("mean_pass_rate", F.expr("total / n_runs"))
        .select(
            *agent_columns, F.posexplode_outer(partial_sums).alias("resample", "part")
        )
        .groupBy(*agent_columns, "resample")
        .agg(F.expr("sum(part) / n_runs AS resampled_mean"))
        .groupBy(agent_columns)
        .agg(bounds.alias("bounds"))
        .selectExpr(*agent_columns, "bounds[0] AS ci_low", "bounds[1] AS ci_high")
        .withColumn("verdict", verdict.otherwise("unclear"))
    )


def _bootstrap_shard(
    agent_name: str,
    shard: int,
    runs_per_shard: np.ndarray,
    rates: np.ndarray,
    counts: np.ndarray,
    n_resamples: int,
) -> np.ndarray:
    """Return one shard's partial sum for each bootstrap resample."""
    seed = zlib.crc32(agent_name.encode())
    n_runs = runs_per_shard.sum()
    n_draws = np.random.default_rng([seed, 0]).multinomial(
        n_runs, runs_per_shard / n_runs, n_resamples
    )[:, shard]
    return (
        np.random.default_rng([seed, 1 + shard]).multinomial(
            n_draws, counts / counts.sum()
        )
        @ rates
    )
