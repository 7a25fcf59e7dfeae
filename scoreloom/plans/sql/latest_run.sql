SELECT run_id, agent_name, started_at, overall_pass_rate, p90_latency_ms, avg_cost_usd
FROM eval_runs
ORDER BY started_at DESC, run_id DESC
LIMIT 1
