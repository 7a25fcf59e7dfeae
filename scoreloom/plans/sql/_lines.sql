WITH parsed AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc
    FROM eval_set_lines WHERE regexp_matches(raw_line, '[^\s\p{Z}]')
)
SELECT set_id, line_no, agent_name,
    coalesce(json_type(doc, '$.inputs.messages') = 'ARRAY'
        AND len([kind FOR kind IN json_type(doc, '$.inputs.messages[*]') IF kind <> 'OBJECT']) = 0
        AND json_type(doc, '$.expectations.expectation_spec.category') = 'VARCHAR', false) AS valid,
    CASE WHEN valid THEN from_json(doc -> '$.inputs.messages', '[{"role": "VARCHAR", "content": "VARCHAR"}]')
    END AS messages,
    CASE WHEN valid THEN from_json(doc -> '$.expectations.expectation_spec', '{"category": "VARCHAR",
        "locations": ["VARCHAR"], "expected_tools": ["VARCHAR"], "tool_match_mode": "VARCHAR",
        "expected_behavior": "VARCHAR"}') END AS spec,
    CASE WHEN valid THEN doc ->> '$.tags.example_id' END AS tagged_id
FROM parsed
