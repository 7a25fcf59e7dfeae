SELECT * REPLACE (
        if(isnan(overall_pass_rate), NULL, overall_pass_rate) AS overall_pass_rate,
        if(isnan(p90_latency_ms), NULL, p90_latency_ms) AS p90_latency_ms,
        if(isnan(avg_cost_usd), NULL, avg_cost_usd) AS avg_cost_usd),
    row_number() OVER (PARTITION BY agent_name ORDER BY started_at, run_id) AS nth
FROM eval_runs
