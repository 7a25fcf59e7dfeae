-- uses: _texts
WITH masked AS (
    SELECT source, id, replace(
        list_reduce(patterns, lambda text, pattern: regexp_replace(text, pattern, '[REDACTED]', 'g'), marked),
        chr(1) || '_', '') AS text
    FROM _texts
)
SELECT source, id, if(length(text) > 4000, text[:4000] || '... [truncated]', text) AS redacted,
    coalesce(length(text) > 4000, false) AS truncated
FROM masked
