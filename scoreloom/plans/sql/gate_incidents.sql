-- uses: quality_gates
WITH ordered AS (
    SELECT run_id, agent_name, started_at, violations, passed, lead(started_at) OVER series AS next_start,
        row_number() OVER series - row_number() OVER (PARTITION BY agent_name, passed ORDER BY started_at, run_id)
            AS island
    FROM eval_runs JOIN quality_gates USING (run_id, agent_name)
    WHERE status = 'SUCCESS' AND notes IS DISTINCT FROM 'run_type=dry_run'
    WINDOW series AS (PARTITION BY agent_name ORDER BY started_at, run_id)
)
SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id, agent_name, min(started_at) AS opened_at,
    count(*) AS n_runs, list_sort(list_distinct(flatten(list(violations)))) AS gates,
    last(next_start ORDER BY started_at, run_id) AS recovered_at
FROM ordered
WHERE NOT passed
GROUP BY agent_name, island
