-- uses: eval_matrix, _truth
WITH named AS (
    SELECT *, struct_pack(category, locations, expected_tools, tool_match_mode, expected_behavior) AS spec,
        [array_to_string([upper(part[1]) || lower(part[2:]) FOR part IN regexp_extract_all(city, '\pL+|\PL+')], '')
            FOR city IN locations] AS titles
    FROM eval_matrix
)
SELECT agent_name, ordinal, example_id,
    CASE category
        WHEN 'single_tool_weather' THEN 'What''s the current weather like in ' || titles[1] || '?'
        WHEN 'single_tool_vacation' THEN 'When is the best time of year to visit ' || titles[1] || '?'
        WHEN 'combo_both_tools' THEN 'I''m thinking about a trip to ' || titles[1]
            || '. What''s the weather like right now, and what are the best months to visit?'
        WHEN 'multi_city_combo' THEN 'Compare ' || titles[1] || ' and ' || titles[2]
            || ' for a vacation: tell me the current weather in each and the best months to go for each city.'
        WHEN 'edge_unsupported_location' THEN 'What''s the weather like in Tokyo right now?'
        WHEN 'edge_no_tool_needed' THEN 'Hi! What can you help me with?'
        ELSE 'Tell me about visiting ' || titles[1] || '.'
    END AS prompt,
    expected_facts, expected_keywords, expected_key_facts
FROM named JOIN _truth USING (agent_name, spec)
WHERE month = 1
