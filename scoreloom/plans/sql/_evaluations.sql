-- uses: pair_results, decode_payload, _outputs, _feedback
WITH examples AS (
    SELECT true AS traced, trace_id, run_id, agent_name, latency_ms, total_tokens, true AS answered
    FROM pair_results JOIN decode_payload USING (trace_id)
    UNION ALL SELECT false, trace_id, run_id, agent_name, latency_ms, total_tokens, outcome = 'answered' FROM _outputs
), verdicts AS (
    SELECT traced, trace_id, bool_and(pass_fail = 'pass') AS passed,
        max(numeric_value) FILTER (scorer_name = 'estimated_cost_usd') AS cost
    FROM _feedback GROUP BY ALL
), runs AS (
    SELECT traced, run_id, agent_name, count(*)::INT AS num_examples,
        (count(*) FILTER (NOT answered))::INT AS num_unanswered, (count(*) FILTER (passed))::INT AS num_passed,
        (count(*) FILTER (NOT passed))::INT AS num_failed, avg(passed::INT) AS overall_pass_rate,
        list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies,
        avg(cost) AS avg_cost_usd, sum(cost) AS total_cost_usd, coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens
    FROM examples LEFT JOIN verdicts USING (traced, trace_id) GROUP BY ALL
)
SELECT *,
    latencies[round_even(0.5 * (len(latencies) - 1), 0)::INT + 1] AS p50_latency_ms,
    latencies[round_even(0.9 * (len(latencies) - 1), 0)::INT + 1] AS p90_latency_ms,
    latencies[round_even(0.99 * (len(latencies) - 1), 0)::INT + 1] AS p99_latency_ms,
    if(overall_pass_rate < 0.9, ['pass_rate'], []) || if(p90_latency_ms > 6000, ['p90_latency'], [])
        || if(avg_cost_usd > 0.02, ['avg_cost'], []) AS violations
FROM runs
