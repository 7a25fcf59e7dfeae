-- uses: run_summary
WITH pending AS (
    SELECT run_id, count(*) AS n
    FROM tracking_runs JOIN eval_examples USING (set_id) ANTI JOIN traces USING (run_id, ordinal) GROUP BY run_id
)
SELECT run_id, agent_name, num_examples, num_passed, num_failed, overall_pass_rate, p90_latency_ms, avg_cost_usd,
    coalesce(n, 0)::INT AS n_pending,
    (overall_pass_rate < 0.9 OR p90_latency_ms > 6000 OR avg_cost_usd > 0.02) IS NOT TRUE AS gates_passed
FROM run_summary LEFT JOIN pending USING (run_id)
