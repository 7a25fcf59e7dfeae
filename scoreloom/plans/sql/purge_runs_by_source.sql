WITH all_rows AS (
    SELECT 'tracking_runs' AS table_name, agent_name, run_source FROM tracking_runs
    UNION ALL SELECT 'traces', traces.agent_name, run_source FROM traces LEFT JOIN tracking_runs USING (run_id)
)
SELECT table_name, agent_name, count(*) AS rows_before,
    count(*) FILTER (run_source IS DISTINCT FROM 'local') AS rows_after
FROM all_rows
GROUP BY ALL
