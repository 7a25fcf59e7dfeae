-- uses: _calls
SELECT agent_name, to_timestamp(epoch_us(sent_at) // 600000000 * 600) AS window_start, count(*) AS n_calls,
    count(*) FILTER (status < 400) AS n_ok, count(*) FILTER (retryable) AS n_retryable,
    count(*) >= 10 AND avg(retryable::INT) >= 0.5 AS alert
FROM _calls
GROUP BY ALL
