-- uses: _calls, extract_answer
WITH found AS (
    SELECT call_id,
        CASE
            WHEN len(json_keys(doc, '$.usage')) > 0 THEN doc -> '$.usage'
            WHEN len(json_keys(doc, '$.platform_output.usage')) > 0 THEN doc -> '$.platform_output.usage'
        END AS usage,
        [if(coalesce(text, '') = '', 0, greatest(1, length(text) // 4))
            FOR text IN [array_to_string([coalesce(m.content, '') FOR m IN messages], chr(10)), answer]] AS estimates
    FROM _calls JOIN extract_answer USING (call_id)
    WHERE doc IS NOT NULL
), counted AS (
    SELECT *, [CASE WHEN json_type(usage, name) IN ('BIGINT', 'UBIGINT') THEN (usage ->> name)::BIGINT END FOR name IN [
        if(json_exists(usage, 'prompt_tokens'), 'prompt_tokens', 'input_tokens'),
        if(json_exists(usage, 'completion_tokens'), 'completion_tokens', 'output_tokens'),
        'total_tokens']] AS reported
    FROM found
)
SELECT call_id, if(usage IS NULL, estimates[1], reported[1]) AS input_tokens,
    if(usage IS NULL, estimates[2], reported[2]) AS output_tokens,
    if(usage IS NULL, estimates[1] + estimates[2], reported[3]) AS total_tokens,
    if(usage IS NULL, 'estimated_chars', 'endpoint_reported') AS usage_source
FROM counted
