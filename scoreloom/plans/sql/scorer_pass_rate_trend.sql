SELECT run_id, scorer_name, r.agent_name, started_at, count(*) AS n, count(*) FILTER (pass_fail = 'pass') AS n_pass,
    avg((pass_fail = 'pass')::INT) AS pass_rate, avg(if(isnan(numeric_value), NULL, numeric_value)) AS avg_numeric_value
FROM eval_scores_long JOIN eval_runs r USING (run_id)
WHERE pass_fail IS NOT NULL
GROUP BY ALL
