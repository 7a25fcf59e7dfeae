-- uses: _traces
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS doc FROM _traces
), fields AS (
    SELECT *,
        CASE
            WHEN response IS NULL OR json(doc)::VARCHAR IN ('null', 'false', '0', '0.0', '-0', '""', '[]', '{}')
                THEN 'empty'
            WHEN doc IS NULL THEN 'text'
            WHEN json_type(doc) = 'OBJECT' THEN 'object'
            ELSE 'value'
        END AS kind,
        [CASE WHEN json_type(doc, path) = 'VARCHAR' THEN doc ->> path END
            FOR path IN ['$.response', '$.content', '$.usage_source', '$']] AS texts,
        [round_even(try_cast(doc ->> ('$.usage.' || name || '_tokens') AS DECIMAL(30, 9)), 0)::BIGINT
            FOR name IN ['input', 'output', 'total']] AS counts
    FROM parsed
)
SELECT trace_id, kind,
    CASE kind WHEN 'empty' THEN NULL WHEN 'object' THEN texts[1] ELSE coalesce(texts[4], response) END AS answer,
    CASE kind
        WHEN 'empty' THEN '{}'
        WHEN 'object' THEN coalesce(nullif(texts[1], ''), nullif(texts[2], ''), response)
        ELSE answer
    END AS scored_text,
    CASE WHEN json_type(doc, '$.latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.latency_ms')::DOUBLE END AS reported_latency_ms,
    CASE
        WHEN isnan(execution_duration) THEN NULL
        WHEN execution_duration <> 0 THEN execution_duration
        ELSE reported_latency_ms
    END AS latency_ms,
    counts[1] AS input_tokens, counts[2] AS output_tokens, counts[3] AS total_tokens, texts[3] AS usage_source
FROM fields
