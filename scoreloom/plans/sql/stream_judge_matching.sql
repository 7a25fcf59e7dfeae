-- uses: _traces
SELECT trace_id, count(DISTINCT reply_id) AS n_replies, list_sort(list_distinct(list(judge))) AS judges,
    coalesce(bool_or(lower(verdict) IN ('no', 'false', 'incorrect', '0')), false) AS any_fail,
    max(replied_at) AS last_reply_at
FROM _traces t
LEFT JOIN (SELECT * FROM judge_replies WHERE verdict IS NOT NULL) j ON j.run_id = t.run_id AND j.ordinal = t.ordinal
    AND epoch_us(replied_at) BETWEEN epoch_us(request_time) AND epoch_us(request_time) + 600000000
WHERE t.run_id IS NOT NULL AND t.ordinal IS NOT NULL
GROUP BY trace_id
