-- uses: tag_runs
SELECT run_id, agent_name, run_source, started_at, tag_value AS run_type
FROM tracking_runs JOIN tag_runs USING (run_id)
WHERE tag_key = 'run_type' AND tag_value = 'dry_run'
