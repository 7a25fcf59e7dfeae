"""Test the models against brute-force implementations and held-out data. All histories are synthetic."""

import itertools
import math
import random

import numpy as np
import pytest

from scoreloom.models import intervals, latency, ratings
from tests.comparison import assert_same_rows
from tests.rows import index_by_key, collect_rows, result, score, make_run_row


def test_rating_iterations_do_not_broadcast_ratings_or_counts(store_of, monkeypatch):
    original_stored, captured_dfs = ratings.stored, []

    def capture_and_store(df, purpose):
        captured_dfs.append(df)
        return original_stored(df, purpose)

    monkeypatch.setattr(ratings, "stored", capture_and_store)
    store = store_of(eval_results=[result("run", "easy"), result("run", "hard", False)])
    captured_dfs.append(ratings.rate_agents_and_examples(store.read("eval_results")))
    assert len(captured_dfs) > 3
    assert not any(
        "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
        for df in captured_dfs
    )


@pytest.mark.parametrize("shard_size", [2, 1000])
def test_confidence_intervals_approximate_exact_bootstrap_quantiles(
    store_of, shard_size
):
    pass_rates_by_agent = {
        "mixed": [0.6, 0.85, 0.9, 0.97, 1.0, 1.0],
        "low": [0.1, 0.2, 0.4, 0.5, 0.8],
        "steady": [0.9] * 6,
        "few": [1.0] * 4,
    }
    runs_df = store_of(
        eval_runs=[
            make_run_row(f"{agent}{index}", agent_name=agent, overall_pass_rate=rate)
            for agent, rates in pass_rates_by_agent.items()
            for index, rate in enumerate([*rates, None, math.nan])
        ]
    ).read("eval_runs")

    interval_rows = collect_rows(
        intervals.pass_rate_intervals(runs_df, shard_size=shard_size)
    )
    assert index_by_key(interval_rows, "agent_name", "verdict") == {
        "mixed": "unclear",
        "low": "below",
        "steady": "above",
    }
    for row in interval_rows:
        rates = pass_rates_by_agent[row["agent_name"]]
        bootstrap_means = np.mean(
            list(itertools.product(rates, repeat=len(rates))), axis=1
        )
        q1, q5, q95, q99 = np.quantile(
            bootstrap_means, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf"
        )
        assert (
            q1 - 1e-9 <= row["ci_low"] <= q5 + 1e-9
            and q95 - 1e-9 <= row["ci_high"] <= q99 + 1e-9
        )
        assert (row["n_runs"], row["mean_pass_rate"]) == (
            len(rates),
            pytest.approx(np.mean(rates)),
        )
    assert_same_rows(
        collect_rows(
            intervals.pass_rate_intervals(runs_df.repartition(5), shard_size=shard_size)
        ),
        interval_rows,
    )


def test_latency_model_fits_each_agent_at_high_cardinality(spark):
    results_df = spark.range(30_000).selectExpr(
        "'run' AS run_id",
        "string(id) AS example_id",
        "string(id % 20000) AS agent_name",
        "'weather' AS category",
        *(f"100 AS {token_type}_tokens" for token_type in ("input", "output", "total")),
        "exp(3 + id % 20000 / 2500) AS latency_ms",
    )
    predictions = collect_rows(latency.predict(latency.train(results_df), results_df))
    assert mean_absolute_log_error(predictions) < 1e-6 and not any(
        row["is_slow"] for row in predictions
    )


def compute_roc_auc(predictions):
    labels, probs = np.array(
        [
            (row["label"], row["p_fail"])
            for row in predictions
            if row["label"] is not None
        ]
    ).T
    assert np.mean((probs - labels) ** 2) < labels.var()
    return (np.sign(probs[labels == 1][:, None] - probs[labels == 0]).mean() + 1) / 2


def mean_absolute_log_error(predictions):
    return np.mean(
        [abs(math.log(row["predicted_ms"] / row["latency_ms"])) for row in predictions]
    )
