-- uses: _traces, pair_results, tool_trace_inspection
WITH compared AS (
    SELECT p.agent_name, category, len(list_distinct(coalesce(spec.expected_tools, []))) AS n_wanted,
        len([tool FOR tool IN tools IF list_contains(spec.expected_tools, tool)]) AS n_hit, len(tools) > n_hit AS extra,
        n_hit = n_wanted OR coalesce(spec.tool_match_mode <> 'all' AND n_hit > 0, false) AS satisfied
    FROM pair_results p
    JOIN _traces USING (trace_id) JOIN tool_trace_inspection USING (trace_id) JOIN eval_examples USING (record_id)
    WHERE len([s FOR s IN spans IF s.span_type IN ('CHAT_MODEL', 'TOOL')]) > 0
)
SELECT agent_name, category, count(*) AS n_traces, count(*) FILTER (satisfied) AS n_satisfied,
    count(*) FILTER (extra) AS n_with_extra, avg(satisfied::INT) AS accuracy
FROM compared
GROUP BY ALL
