-- uses: _configs
WITH offered AS (
    SELECT set_id, agent_name, tools, unnest(supported_locations) AS spelled
    FROM (SELECT DISTINCT set_id, agent_name FROM eval_examples) JOIN _configs USING (agent_name)
), wanted AS (
    SELECT DISTINCT set_id, agent_name, lower(regexp_replace(spelled, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS location,
        unnest(tools) AS tool
    FROM offered
), asked AS (
    SELECT set_id, agent_name, spec.expected_tools AS tools,
        lower(regexp_replace(unnest(spec.locations), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS location
    FROM eval_examples WHERE coalesce(spec.expected_behavior, 'answer') = 'answer'
)
SELECT set_id, agent_name, location, tool, count(asked.location) > 0 AS location_tested
FROM wanted LEFT JOIN asked USING (set_id, agent_name, location)
WHERE location IS NOT NULL AND tool IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (list_contains(tools, tool)) = 0
