-- uses: tag_runs
-- Every row of the five tables that a clean-up touches, with the agent of its run and whether that run is dry.
WITH tracked AS (
    SELECT run_id, agent_name AS run_agent, is_dry_run AS is_dry
    FROM tracking_runs JOIN tag_runs USING (run_id) WHERE tag_key = 'run_type'
), stored AS (
    SELECT run_id, agent_name AS run_agent, notes = 'run_type=dry_run' AS is_dry FROM eval_runs
)
SELECT * FROM (
    SELECT 'tracking_runs' AS table_name, run_id, agent_name, NULL AS trace_id FROM tracking_runs
    UNION ALL SELECT 'traces', run_id, agent_name, trace_id FROM traces
) LEFT JOIN tracked USING (run_id)
UNION ALL
SELECT * FROM (
    SELECT 'eval_runs', run_id, agent_name, NULL FROM eval_runs
    UNION ALL SELECT 'eval_results', run_id, agent_name, NULL FROM eval_results
    UNION ALL SELECT 'eval_scores_long', run_id, agent_name, NULL FROM eval_scores_long
) LEFT JOIN stored USING (run_id)
