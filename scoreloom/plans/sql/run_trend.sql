SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS position, agent_name, run_source, started_at,
    num_examples, overall_pass_rate, p50_latency_ms, p90_latency_ms, p99_latency_ms, avg_cost_usd, total_cost_usd,
    total_tokens
FROM eval_runs
