-- uses: _logged_results
WITH runs AS (
    SELECT run_id, count(*)::INT AS num_examples, (count(*) FILTER (overall_pass))::INT AS num_passed,
        (count(*) FILTER (NOT overall_pass))::INT AS num_failed, avg(overall_pass::INT) AS overall_pass_rate,
        list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies,
        avg(estimated_cost_usd) AS avg_cost_usd, sum(estimated_cost_usd) AS total_cost_usd,
        coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
        coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens,
        coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens
    FROM _logged_results GROUP BY run_id
)
SELECT run_id, agent_name, started_at, timezone('UTC', started_at)::DATE AS run_date,
    num_examples, num_passed, num_failed, overall_pass_rate,
    latencies[round_even(0.5 * (len(latencies) - 1), 0)::INT + 1] AS p50_latency_ms,
    latencies[round_even(0.9 * (len(latencies) - 1), 0)::INT + 1] AS p90_latency_ms,
    latencies[round_even(0.99 * (len(latencies) - 1), 0)::INT + 1] AS p99_latency_ms,
    avg_cost_usd, total_cost_usd, total_input_tokens, total_output_tokens, total_tokens
FROM runs JOIN tracking_runs USING (run_id)
