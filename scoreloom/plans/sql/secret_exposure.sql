-- uses: _texts, _traces
WITH hits AS (
    SELECT id AS trace_id, generate_subscripts(patterns, 1)::INT AS pattern_no,
        len(regexp_extract_all(marked, unnest(patterns))) AS n
    FROM _texts WHERE source = 'response'
)
SELECT agent_name, pattern_no, owner, count(*) AS n_traces, sum(n)::BIGINT AS n_matches,
    min(request_time) AS first_seen, max(request_time) AS last_seen
FROM hits JOIN _traces USING (trace_id) LEFT JOIN agent_registry USING (agent_name)
WHERE n > 0
GROUP BY ALL
