WITH counted AS (
    SELECT run_id, count(*) FILTER (judged) AS n_judge_rows,
        count(*) FILTER (judged AND value IS NULL) AS n_judge_errors,
        count(*) FILTER (NOT judged) AS n_code_rows, count(*) FILTER (NOT judged AND value IS NULL) AS n_code_errors
    FROM (SELECT *, scorer_name IN ('safety', 'relevance_to_query', 'correctness', 'no_fabricated_destinations',
        'actionable_vacation_recommendation', 'tool_usage_validator') AS judged FROM eval_scores_long)
    GROUP BY run_id
)
SELECT run_id, agent_name, n_judge_rows, n_judge_errors, n_code_rows, n_code_errors,
    if(n_code_errors / nullif(n_code_rows, 0) >= 0.5, 'endpoint', 'judges') AS cause, overall_pass_rate
FROM counted LEFT JOIN eval_runs USING (run_id)
WHERE n_judge_errors / nullif(n_judge_rows, 0) >= 0.5
