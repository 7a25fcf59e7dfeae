-- uses: _runs
WITH long AS (
    SELECT run_id, agent_name, nth, unnest(['overall_pass_rate', 'p90_latency_ms', 'avg_cost_usd']) AS metric,
        unnest([overall_pass_rate, p90_latency_ms, avg_cost_usd]) AS value
    FROM _runs
), compared AS (
    SELECT r.run_id, r.metric, r.agent_name, r.value, count(b.value)::INT AS n_baseline, avg(b.value) AS baseline_mean,
        if(stddev_samp(b.value) < 1e-9, 0, stddev_samp(b.value)) AS baseline_stddev
    FROM long r JOIN long b ON b.agent_name = r.agent_name AND b.metric = r.metric AND r.nth - b.nth BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT *,
    coalesce(baseline_stddev > 0 AND abs(value - baseline_mean) - 2 * baseline_stddev >= 1e-9, false) AS is_anomalous
FROM compared
