-- uses: _traces, decode_payload
WITH points AS (
    SELECT agent_name, length(answer) AS x, output_tokens AS y,
        request_time < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS trains
    FROM decode_payload JOIN _traces USING (trace_id)
    WHERE usage_source = 'endpoint_reported' AND answer <> '' AND output_tokens IS NOT NULL
), slopes AS (
    SELECT agent_name, sum(x * y) / sum(x * x) AS tokens_per_char
    FROM points WHERE trains GROUP BY agent_name HAVING count(DISTINCT x) >= 2
)
SELECT agent_name, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test, tokens_per_char,
    avg(abs(y - tokens_per_char * x)) FILTER (NOT trains) AS fitted_mae,
    avg(abs(y - greatest(1, x // 4))) FILTER (NOT trains) AS rule_mae
FROM points JOIN slopes USING (agent_name)
GROUP BY agent_name, tokens_per_char
