-- uses: run_summary, pair_results, scores_long
WITH new_runs AS (
    SELECT s.run_id, s.run_date FROM run_summary s ANTI JOIN eval_runs ON tracking_run_id = s.run_id
), all_rows(table_name, run_date, is_new) AS (
    SELECT 'eval_runs', run_date, false FROM eval_runs
    UNION ALL SELECT 'eval_results', run_date, false FROM eval_results
    UNION ALL SELECT 'eval_scores_long', run_date, false FROM eval_scores_long
    UNION ALL SELECT 'eval_runs', run_date, true FROM new_runs
    UNION ALL SELECT 'eval_results', new_runs.run_date, true FROM pair_results JOIN new_runs USING (run_id)
    UNION ALL SELECT 'eval_scores_long', run_date, true
        FROM scores_long JOIN new_runs USING (run_id) WHERE scorer_name IS NOT NULL
)
SELECT table_name, run_date, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after
FROM all_rows
GROUP BY ALL
