-- uses: _traces, decode_payload
WITH sources AS (
    SELECT p.*, u, total_cost_usd,
        NOT (coalesce(u.input_tokens, u.output_tokens, u.total_tokens) IS NULL
            OR (coalesce(u.input_tokens, 0) = 0 AND coalesce(u.output_tokens, 0) = 0
                AND coalesce(u.total_tokens, 0) <> 0)) AS traced,
        coalesce(p.input_tokens, 0) <> 0 AS reported
    FROM (SELECT *, token_usage AS u FROM _traces) JOIN decode_payload p USING (trace_id)
)
SELECT trace_id,
    coalesce(if(traced, u.input_tokens, NULL), if(reported, input_tokens, NULL)) AS input_tokens,
    coalesce(if(traced, u.output_tokens, NULL), if(reported, output_tokens, NULL)) AS output_tokens,
    coalesce(if(traced, u.total_tokens, NULL), if(reported, total_tokens, NULL)) AS total_tokens,
    CASE WHEN traced THEN 'trace_exact' WHEN reported THEN coalesce(usage_source, 'endpoint_reported_or_estimated')
    END AS usage_source,
    if(traced, if(isnan(total_cost_usd), NULL, total_cost_usd), NULL) AS exact_cost_usd
FROM sources
