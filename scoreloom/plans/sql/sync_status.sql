WITH states AS (
    SELECT agent_name, started_at, CASE
        WHEN run_id IN (SELECT tracking_run_id FROM eval_runs WHERE status = 'SUCCESS') THEN 'synced'
        WHEN run_id IN (SELECT tracking_run_id FROM eval_runs) THEN 'stuck'
        ELSE 'not_synced' END AS state
    FROM tracking_runs
    UNION ALL
    SELECT h.agent_name, h.started_at, 'history_only'
        FROM eval_runs h ANTI JOIN tracking_runs t ON t.run_id = tracking_run_id
)
SELECT agent_name, state, count(*) AS n_runs, min(started_at) AS oldest_start, max(started_at) AS newest_start
FROM states
GROUP BY ALL
