"""Response latency prediction: a linear regression of log latency on agent, category and token counts.

The few token-count slopes are solved exactly from the normal equations. Agents and categories have unbounded
cardinality, so their effects are kept in a DataFrame that is fitted and applied with joins.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.monitoring.trends import deduplicate_results
from scoreloom.operators.payloads import TOKEN_COUNTS
from scoreloom.operators.skew import lookup
from scoreloom.session import checkpoint

_SIZE_FEATURES = {
    f"{column}_{suffix}": formula
    for column in TOKEN_COUNTS
    for suffix, formula in {
        "log": f"ln(1D + greatest({column}, 0))",
        "log_squared": f"pow(ln(1D + greatest({column}, 0)), 2)",
        "missing": f"double({column} IS NULL)",
    }.items()
}
_CATEGORICAL_FEATURES = {
    "agent": "concat('agent=', agent_name)",
    "kind": "concat_ws('=', 'category', category)",
}
_NUMERIC_COLUMNS = (*_SIZE_FEATURES, "log_latency")
_DEFAULT_LATENCY_MS = 1000.0
_RIDGE_PENALTY = 1e-5


@dataclass(frozen=True)
class LatencyModel:
    """Fitted model: the size-feature slopes, the `intercept`, and the `effect` of each `level` (agent or category)."""

    slopes: dict[str, float]
    effects: DataFrame

    def save(self, path: str) -> None:
        """Write the model as a single Parquet table. `path` must not already exist."""
        slopes = F.create_map(
            *(F.lit(item) for pair in self.slopes.items() for item in pair)
        )
        self.effects.union(
            self.effects.sparkSession.range(1).select(F.explode(slopes))
        ).write.parquet(path)


def filter_valid_latencies(results: DataFrame) -> DataFrame:
    """Return deduplicated results with a positive, finite latency."""
    latencies = deduplicate_results(
        results.filter("latency_ms > 0 AND latency_ms < double('Infinity')")
    )
    return latencies.select(
        "run_id",
        "example_id",
        "created_at",
        "agent_name",
        "category",
        *TOKEN_COUNTS,
        "latency_ms",
    )


def train(latencies: DataFrame, iterations: int = 2) -> LatencyModel:
    """Fit the slopes within (agent, category) groups, then backfit the level effects on the group residuals.

    Effects shrink towards zero by the ratio of within-group to between-group variance, which avoids overfitting
    levels with few observations. With no training data the model predicts one second.
    """
    features = _with_features(latencies).withColumn("log_latency", F.ln("latency_ms"))
    means = [F.avg(name).alias(name) for name in _NUMERIC_COLUMNS]
    groups = checkpoint(
        features.groupBy(*_CATEGORICAL_FEATURES).agg(F.count("*").alias("n"), *means)
    )
    slopes, rss = _fit_within_group_slopes(features, groups)

    groups = groups.select(
        *_CATEGORICAL_FEATURES,
        "n",
        (F.col("log_latency") - _size_effect(slopes)).alias("left"),
    )
    n_rows, n_groups, intercept, between_variance = groups.selectExpr(
        "sum(n)", "count(*)", "sum(n * left) / sum(n)", "var_pop(left)"
    ).first()
    intercept = intercept if n_groups else float(np.log(_DEFAULT_LATENCY_MS))
    shrinkage = (
        rss / max(n_rows - n_groups, 1) / max(between_variance, 1e-12)
        if n_groups
        else 0.0
    )

    fitted = {}
    for factor, other_factor in [("agent", "kind"), ("kind", "agent")] * iterations + [
        ("agent", "kind")
    ]:
        with_effects = (
            lookup(groups, fitted[other_factor], [other_factor])
            if fitted
            else groups.withColumn("effect", F.lit(0.0))
        )
        effect = F.sum(F.col("n") * (F.col("left") - intercept - F.col("effect"))) / (
            F.sum("n") + shrinkage
        )
        fitted[factor] = with_effects.groupBy(factor).agg(effect.alias("effect"))
    effects = checkpoint(fitted["agent"].union(fitted["kind"]).toDF("level", "effect"))
    return LatencyModel(slopes | {"intercept": intercept}, effects)


def predict(
    model: LatencyModel, latencies: DataFrame, slow_factor: float = 2.0
) -> DataFrame:
    """Return each result's `predicted_ms`, with `is_slow` set if latency exceeds `slow_factor` times the prediction."""
    features = _with_features(latencies)
    log_prediction = _size_effect(model.slopes) + model.slopes["intercept"]
    for factor in _CATEGORICAL_FEATURES:
        features = lookup(
            features, model.effects.toDF(factor, f"{factor}_effect"), [factor]
        )
        log_prediction += F.coalesce(f"{factor}_effect", F.lit(0.0))
    predicted_ms = F.exp(
        F.least(F.greatest(log_prediction, F.lit(-700)), F.lit(700))
    ).alias("predicted_ms")
    return features.select(
        "run_id", "example_id", "latency_ms", predicted_ms
    ).withColumn("is_slow", F.col("latency_ms") > slow_factor * F.col("predicted_ms"))


def load(path: str) -> LatencyModel:
    """Load a model written by `LatencyModel.save`."""
    coefficients = SparkSession.active().read.parquet(path)
    is_slope = F.col("level").isin(*_SIZE_FEATURES, "intercept")
    return LatencyModel(
        dict(coefficients.filter(is_slope).collect()), coefficients.filter(~is_slope)
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"{formula} AS {name}"
            for name, formula in (_CATEGORICAL_FEATURES | _SIZE_FEATURES).items()
        ),
    )


def _size_effect(slopes: dict[str, float]) -> Column:
    return F.expr(" + ".join(f"{name} * {slopes[name]!r}D" for name in _SIZE_FEATURES))


def _fit_within_group_slopes(
    features: DataFrame, groups: DataFrame
) -> tuple[dict[str, float], float]:
    """Fit least squares on deviations from the group means; return the slopes and the residual sum of squares."""
    pairs = list(combinations_with_replacement(range(len(_NUMERIC_COLUMNS)), 2))
    weighted = features.selectExpr("1 AS weight", *_NUMERIC_COLUMNS).union(
        groups.selectExpr("-n", *_NUMERIC_COLUMNS)
    )
    products = (
        f"coalesce(sum(weight * {_NUMERIC_COLUMNS[i]} * {_NUMERIC_COLUMNS[j]}), 0)"
        for i, j in pairs
    )
    n_rows, *sums = weighted.selectExpr("count_if(weight > 0)", *products).first()
    scatter = np.zeros((len(_NUMERIC_COLUMNS), len(_NUMERIC_COLUMNS)))
    for (i, j), total in zip(pairs, sums):
        scatter[i, j] = scatter[j, i] = total
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + _RIDGE_PENALTY * (n_rows + 1) * np.eye(len(_SIZE_FEATURES)),
        scatter[:-1, -1],
    )
    return dict(zip(_SIZE_FEATURES, slopes.tolist())), max(
        float(scatter[-1, -1] - slopes @ scatter[:-1, -1]), 0.0
    )
