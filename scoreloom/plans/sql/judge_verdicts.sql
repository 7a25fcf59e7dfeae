-- uses: _judgements, _verdict_words
SELECT trace_id, judge, origin, value, reply_id, pass_fail
FROM _judgements LEFT JOIN _verdict_words ON word = lower(value)
WHERE traced
