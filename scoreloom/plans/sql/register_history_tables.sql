-- uses: tag_runs, run_summary, pair_results, scores_long
WITH dry AS (
    SELECT run_id FROM eval_runs WHERE notes = 'run_type=dry_run'
), new_runs AS (
    SELECT s.run_id, s.run_date
    FROM run_summary s
    ANTI JOIN (FROM eval_runs ANTI JOIN dry USING (run_id)) ON tracking_run_id = s.run_id
    WHERE s.run_id NOT IN (SELECT run_id FROM tag_runs WHERE is_dry_run)
), stored(table_name, run_id, run_date) AS (
    SELECT 'eval_runs', run_id, run_date FROM eval_runs
    UNION ALL SELECT 'eval_results', run_id, run_date FROM eval_results
    UNION ALL SELECT 'eval_scores_long', run_id, run_date FROM eval_scores_long
    UNION ALL SELECT 'agent_registry', NULL, NULL FROM agent_registry
), shown(stage, table_name, run_date) AS (
    SELECT 'registered', table_name, run_date FROM stored
    UNION ALL SELECT unnest(['cleaned', 'synced']), table_name, run_date FROM stored ANTI JOIN dry USING (run_id)
    UNION ALL SELECT 'synced', 'eval_runs', run_date FROM new_runs
    UNION ALL SELECT 'synced', 'eval_results', new_runs.run_date FROM pair_results JOIN new_runs USING (run_id)
    UNION ALL SELECT 'synced', 'eval_scores_long', run_date
        FROM scores_long JOIN new_runs USING (run_id) WHERE scorer_name IS NOT NULL
)
SELECT stage, table_name, run_date, count(*) AS n_rows FROM shown GROUP BY ALL
