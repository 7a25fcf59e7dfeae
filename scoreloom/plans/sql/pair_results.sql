-- uses: _traces
SELECT t.trace_id, t.run_id, t.ordinal, r.agent_name, e.record_id,
    coalesce(e.tags.example_id, 'row_' || t.ordinal) AS example_id,
    e.tags.category AS category, e.spec.expected_behavior AS expected_behavior,
    timezone('UTC', r.started_at)::DATE AS run_date
FROM _traces t
JOIN tracking_runs r USING (run_id)
JOIN eval_examples e ON e.set_id = r.set_id AND e.ordinal = t.ordinal
QUALIFY e.record_id = min(e.record_id) OVER (PARTITION BY t.trace_id)
