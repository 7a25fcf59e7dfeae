-- uses: _configs
WITH agents AS (
    SELECT agent_name, [city FOR city IN supported_locations IF city IS NOT NULL] AS cities
    FROM _configs WHERE len(cities) > 0
), each_city AS (
    SELECT *, unnest(cities) AS city, generate_subscripts(cities, 1) AS nth FROM agents
), blocks(agent_name, block, nth, example_id, category, locations) AS (
    SELECT agent_name, 1, nth, 'weather_only_' || city, 'single_tool_weather', [city] FROM each_city
    UNION ALL SELECT agent_name, 2, nth, 'vacation_only_' || city, 'single_tool_vacation', [city] FROM each_city
    UNION ALL SELECT agent_name, 3, nth, 'combo_both_' || city, 'combo_both_tools', [city] FROM each_city
    UNION ALL SELECT agent_name, 4, nth, 'multi_city_combo_' || (nth - 1), 'multi_city_combo', [cities[1], city]
        FROM each_city WHERE nth IN (2, 3)
    UNION ALL SELECT agent_name, 5, 1, 'edge_unsupported_city', 'edge_unsupported_location', ['tokyo'] FROM agents
    UNION ALL SELECT agent_name, 6, 1, 'edge_no_tool_needed', 'edge_no_tool_needed', [] FROM agents
    UNION ALL SELECT agent_name, 7, 1, 'edge_ambiguous_single_city', 'edge_ambiguous_phrasing', [cities[-1]] FROM agents
)
SELECT agent_name, row_number() OVER (PARTITION BY agent_name ORDER BY block, nth) - 1 AS ordinal,
    example_id, category, locations,
    if(block IN (1, 3, 4, 7), ['get_current_weather'], [])
        || if(block IN (2, 3, 4, 7), ['get_vacation_suggestions'], []) AS expected_tools,
    if(block >= 5, 'any', 'all') AS tool_match_mode,
    CASE block WHEN 5 THEN 'unsupported_location' WHEN 6 THEN 'no_tool_needed' ELSE 'answer' END AS expected_behavior,
    if(len(expected_tools) = 0, 'none', array_to_string(expected_tools, '+')) AS tool_combo
FROM blocks
