-- uses: _calls
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, ordinal ORDER BY attempt, call_id) AS nth FROM _calls
), marked AS (
    SELECT *, min(nth) FILTER (NOT retryable OR attempt >= 6) OVER (PARTITION BY run_id, ordinal) AS final FROM ordered
)
SELECT run_id, ordinal, max(call_id) FILTER (nth = final) AS call_id, max(status) FILTER (nth = final) AS status,
    max(if(isnan(latency_ms), NULL, latency_ms)) FILTER (nth = final) AS latency_ms,
    coalesce(max(CASE WHEN status < 400 THEN 'ok' WHEN retryable THEN 'exhausted' ELSE 'failed' END)
        FILTER (nth = final), 'incomplete') AS outcome,
    (count(*) FILTER (final IS NULL OR nth < final))::INT AS n_retries,
    coalesce(sum(least(2 ** attempt, 30)) FILTER (final IS NULL OR nth < final), 0)::BIGINT AS backoff_s
FROM marked
GROUP BY run_id, ordinal
