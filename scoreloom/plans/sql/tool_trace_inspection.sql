-- uses: _traces
SELECT trace_id, len(names)::INT AS n_tool_spans, list_sort(list_distinct(names)) AS tools, 'yes' AS value,
    if(len(tools) > 0, 'Tools observed in trace: ' || array_to_string(tools, ', ') || '.',
        'The trace shows no named tool calls; the agent may not be instrumented.') AS rationale
FROM (SELECT trace_id, coalesce([s.name FOR s IN spans IF s.span_type = 'TOOL'], []) AS names FROM _traces)
