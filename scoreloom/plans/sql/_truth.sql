-- uses: _configs, _cities, _weather, _vacation, _months, _lines, eval_matrix
-- The expectations of every stored, uploaded and generated spec, by agent and month.
WITH specs AS (
    SELECT agent_name, spec FROM eval_examples
    UNION SELECT agent_name, spec FROM _lines WHERE valid
    UNION SELECT agent_name, struct_pack(category, locations, expected_tools, tool_match_mode, expected_behavior)
        FROM eval_matrix
), cases AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, coalesce(spec.expected_behavior, 'answer') AS behavior,
        [lower(l) FOR l IN coalesce(spec.locations, []) IF l IS NOT NULL] AS requested
    FROM (SELECT agent_name, spec, data_file, unnest(range(1, 13)) AS month
        FROM specs LEFT JOIN _configs USING (agent_name))
), stops AS (
    SELECT *, regexp_replace(asked, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city
    FROM (SELECT *, unnest(requested) AS asked, generate_subscripts(requested, 1) AS nth
        FROM cases WHERE behavior = 'answer')
), said(id, nth, tool, facts, key_facts) AS (
    SELECT id, nth, 1,
        [lower('weather in ' || asked || ' this month (' || name || '): ' || weather), lower(weather)],
        regexp_extract_all(regexp_extract(lower(weather), '(?s)\(.*'), '\d+c')[:1] || [
            word FOR word IN regexp_extract_all(split_part(lower(weather), '(', 1), '[a-z]+')
            IF word NOT IN ('and', 'with', 'occasional', 'very', 'extremely')]
    FROM stops JOIN _weather USING (data_file, city, month) JOIN _months USING (month)
    WHERE list_contains(spec.expected_tools, 'get_current_weather')
    UNION ALL
    SELECT id, nth, 2,
        [lower('best months to visit ' || asked || ': ' || array_to_string(best_names, ', ')),
            lower('avoid: ' || array_to_string(avoid_names, ', ') || '. ' || avoid_reason), lower(description)],
        [lower(m) FOR m IN best_names]
    FROM stops JOIN _vacation USING (data_file, city)
    WHERE list_contains(spec.expected_tools, 'get_vacation_suggestions')
), gathered AS (
    SELECT id, flatten(list(facts ORDER BY nth, tool)) AS facts,
        flatten(list(key_facts ORDER BY nth, tool)) AS key_facts
    FROM said GROUP BY id
), supported AS (
    SELECT data_file, list(city ORDER BY nth) AS cities FROM _cities WHERE section = 'weather_data' GROUP BY data_file
)
SELECT agent_name, spec, month, requested, coalesce(cities, []) AS weather_cities,
    coalesce(facts, []) AS expected_facts, coalesce(key_facts, []) AS expected_key_facts,
    CASE behavior WHEN 'answer' THEN requested WHEN 'unsupported_location' THEN requested || weather_cities ELSE []
    END AS expected_keywords
FROM cases LEFT JOIN gathered USING (id) LEFT JOIN supported USING (data_file)
