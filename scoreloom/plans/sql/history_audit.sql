WITH details AS (
    SELECT run_id, run_date FROM eval_results UNION ALL SELECT run_id, run_date FROM eval_scores_long
), problems(run_id, problem, n) AS (
    SELECT run_id, 'no_run_row', count(*) FROM details ANTI JOIN eval_runs USING (run_id) GROUP BY run_id
    UNION ALL SELECT run_id, 'missing_results', max(num_examples) - count(example_id)
        FROM eval_runs LEFT JOIN eval_results USING (run_id) GROUP BY run_id
    UNION ALL SELECT run_id, 'unscored_examples', count(DISTINCT example_id)
        FROM eval_results ANTI JOIN eval_scores_long USING (run_id, example_id) GROUP BY run_id
    UNION ALL SELECT run_id, 'scores_without_result', count(DISTINCT example_id)
        FROM eval_scores_long ANTI JOIN eval_results USING (run_id, example_id) GROUP BY run_id
    UNION ALL SELECT run_id, 'repeated_results', count(*) - count(DISTINCT example_id) FROM eval_results GROUP BY run_id
    UNION ALL SELECT run_id, 'repeated_scores', count(*) - count(DISTINCT (example_id, scorer_name))
        FROM eval_scores_long GROUP BY run_id
    UNION ALL SELECT run_id, 'other_date', count(*)
        FROM details d JOIN eval_runs r USING (run_id) WHERE d.run_date <> r.run_date GROUP BY run_id
)
SELECT * FROM problems WHERE n > 0
