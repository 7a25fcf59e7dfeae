-- uses: predict_outputs
SELECT 'call ' || run_id || ' ' || o.ordinal AS trace_id, o.*, r.agent_name, e.record_id,
    timezone('UTC', r.started_at)::DATE AS run_date
FROM predict_outputs o
JOIN tracking_runs r USING (run_id)
JOIN eval_examples e ON e.set_id = r.set_id AND e.ordinal = o.ordinal
QUALIFY e.record_id = min(e.record_id) OVER (PARTITION BY run_id, o.ordinal)
