-- uses: _stored_rows
WITH grid AS (
    SELECT DISTINCT agent_name, unnest(['all', 'dry_runs']) AS scope
    FROM _stored_rows WHERE table_name IN ('tracking_runs', 'traces', 'eval_runs')
), doomed AS (
    SELECT if(table_name = 'traces', agent_name, run_agent) AS agent_name, 'all' AS scope, table_name, trace_id
    FROM _stored_rows
    UNION ALL SELECT run_agent, 'dry_runs', table_name, trace_id FROM _stored_rows WHERE is_dry
)
SELECT agent_name, scope, count(*) FILTER (table_name = 'tracking_runs') AS n_tracking_runs,
    count(DISTINCT trace_id) AS n_traces, count(*) FILTER (table_name = 'eval_runs') AS n_history_runs,
    count(*) FILTER (table_name = 'eval_results') AS n_results,
    count(*) FILTER (table_name = 'eval_scores_long') AS n_scores
FROM grid LEFT JOIN doomed USING (agent_name, scope)
GROUP BY ALL
