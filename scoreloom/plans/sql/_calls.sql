SELECT DISTINCT ON (call_id) *,
    coalesce(status IN (429, 502, 503, 504)
        OR (status = 400 AND (contains(body, 'REQUEST_LIMIT_EXCEEDED') OR contains(body, 'Error code: 429'))),
        false) AS retryable,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
FROM endpoint_calls
