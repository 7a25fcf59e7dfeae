-- uses: _runs, rolling_deviation
WITH checks AS (
    SELECT *, if(abs(value - baseline_mean) < 1e-9, 0, value - baseline_mean) AS delta FROM rolling_deviation
)
SELECT r.agent_name, r.run_id, r.started_at,
    r.overall_pass_rate, p.baseline_mean AS baseline_pass_rate, p.delta AS pass_rate_delta,
    r.p90_latency_ms, l.baseline_mean AS baseline_p90_latency_ms, l.delta AS p90_latency_delta_ms,
    r.avg_cost_usd, c.baseline_mean AS baseline_avg_cost_usd, c.delta AS avg_cost_delta_usd,
    p.is_anomalous AS pass_rate_is_anomalous, l.is_anomalous AS latency_is_anomalous,
    c.is_anomalous AS cost_is_anomalous
FROM (SELECT * FROM _runs QUALIFY nth = max(nth) OVER (PARTITION BY agent_name)) r
JOIN checks p ON p.run_id = r.run_id AND p.metric = 'overall_pass_rate'
JOIN checks l ON l.run_id = r.run_id AND l.metric = 'p90_latency_ms'
JOIN checks c ON c.run_id = r.run_id AND c.metric = 'avg_cost_usd'
