-- uses: _evaluations
SELECT run_id, agent_name, num_examples, num_passed, num_failed, overall_pass_rate, p50_latency_ms, p90_latency_ms,
    p99_latency_ms, avg_cost_usd, total_cost_usd, total_tokens, violations
FROM _evaluations
WHERE traced
