-- uses: rolling_deviation
SELECT run_id, metric, agent_name, started_at, value, baseline_mean,
    if(value > baseline_mean, 'up', 'down') AS direction
FROM rolling_deviation JOIN eval_runs USING (run_id, agent_name)
WHERE is_anomalous
