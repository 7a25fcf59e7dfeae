WITH results AS (
    SELECT run_id, example_id, count(*) AS copies
    FROM eval_results
    GROUP BY run_id, agent_name, example_id, category, trace_id, request, response, expected_behavior,
        nullif(latency_ms, 'NaN'::DOUBLE), input_tokens, output_tokens, total_tokens, token_usage_source,
        nullif(estimated_cost_usd, 'NaN'::DOUBLE), overall_pass, created_at, run_date
), scores AS (
    SELECT run_id, example_id, count(*) AS copies
    FROM eval_scores_long
    GROUP BY run_id, agent_name, example_id, category, scorer_name, value, nullif(numeric_value, 'NaN'::DOUBLE),
        pass_fail, rationale, created_at, run_date
), cases AS (
    SELECT run_id, example_id, count(*) AS n FROM results GROUP BY ALL
), details AS (
    SELECT run_id, copies, 1 AS n_results, 0 AS n_scores FROM results
    UNION ALL SELECT run_id, copies, 0, least(copies, coalesce(n, 1)) FROM scores LEFT JOIN cases USING (run_id, example_id)
), runs AS (
    SELECT run_id, status, num_examples,
        coalesce(sum(n_results) FILTER (started_at IS NOT NULL), 0)::BIGINT AS n_results,
        coalesce(sum(n_scores) FILTER (started_at IS NOT NULL), 0)::BIGINT AS n_scores,
        coalesce(sum(copies - n_results - n_scores) FILTER (started_at IS NOT NULL), 0)::BIGINT AS n_dropped,
        coalesce(sum(copies) FILTER (started_at IS NULL), 0)::BIGINT AS n_quarantined
    FROM eval_runs FULL JOIN details USING (run_id)
    GROUP BY ALL
)
SELECT run_id,
    if(status = 'SUCCESS' AND (n_results < num_examples
        OR run_id IN (SELECT run_id FROM cases ANTI JOIN scores USING (run_id, example_id))), 'FAILED', status) AS status,
    n_results, n_scores, n_dropped, n_quarantined
FROM runs
