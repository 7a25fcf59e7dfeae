-- uses: _traces, _configs
WITH spans AS (
    SELECT trace_id, agent_name, request_time, unnest(spans) AS span, generate_subscripts(spans, 1) AS nth FROM _traces
)
SELECT trace_id, (nth - 1)::INT AS position, span.name AS tool, data_file,
    month(timezone('UTC', request_time)) AS month, coalesce(span.argument, '') AS argument,
    lower(regexp_replace(argument, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS city,
    array_to_string([upper(part[1]) || lower(part[2:]) FOR part IN regexp_extract_all(argument, '\pL+|\PL+')], '')
        AS argument_title
FROM spans LEFT JOIN _configs USING (agent_name)
WHERE span.span_type = 'TOOL'
