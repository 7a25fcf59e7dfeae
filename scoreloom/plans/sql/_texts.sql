-- uses: decode_payload
-- Word boundaries are ASCII here, so `marked` puts a removable word character after each other letter.
SELECT *, regexp_replace(text, '([^\P{L}a-zA-Z])', '\1' || chr(1) || '_', 'g') AS marked,
    ['(?i)\bdapi[0-9a-f]{32}\b', '\bAKIA[0-9A-Z]{16}\b', '\bsk-[A-Za-z0-9]{20,}\b', '\bghp_[A-Za-z0-9]{36}\b',
        '(?i)\bBearer[\s\p{Z}]+[A-Za-z0-9\-_.=]{20,}\b',
        '(?i)\b(?:api[_-]?key|secret|password|token)[\s\p{Z}]*[:=][\s\p{Z}]*[''"]?[A-Za-z0-9\-_.=]{8,}[''"]?'
    ] AS patterns
FROM (
    SELECT 'request' AS source, record_id::VARCHAR AS id, messages[-1].content AS text FROM eval_examples
    UNION ALL SELECT 'response', trace_id, answer FROM decode_payload
)
