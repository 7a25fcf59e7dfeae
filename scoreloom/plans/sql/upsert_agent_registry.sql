-- uses: _configs
SELECT *, row_number() OVER (ORDER BY agent_name) AS position
FROM (
    SELECT * FROM agent_registry ANTI JOIN _configs USING (agent_name)
    UNION ALL
    SELECT agent_name, endpoint_name, nullif(endpoint_url, ''), coalesce(tools, []), coalesce(supported_locations, []),
        'unknown', TIMESTAMPTZ '2026-02-10 00:00:00+00', TIMESTAMPTZ '2026-02-10 00:00:00+00'
    FROM _configs
)
