-- uses: _stored_rows
WITH busiest AS (SELECT agent_name FROM tracking_runs GROUP BY ALL ORDER BY count(*) DESC, agent_name LIMIT 1)
SELECT table_name, agent_name, count(*) AS rows_before,
    count(*) FILTER (if(table_name = 'traces', agent_name, run_agent) IS DISTINCT FROM (SELECT * FROM busiest))
        AS rows_after
FROM _stored_rows
GROUP BY table_name, agent_name
