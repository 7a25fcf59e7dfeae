SELECT run_id, agent_name, row_number() OVER (PARTITION BY agent_name ORDER BY started_at, run_id) AS position,
    started_at, p50_latency_ms, p90_latency_ms, p99_latency_ms, total_input_tokens, total_output_tokens, total_tokens,
    avg_cost_usd, total_cost_usd
FROM eval_runs
