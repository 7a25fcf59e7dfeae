-- uses: _answers
WITH requests AS (
    SELECT *, (judge = 'relevance_to_query' AND spec.expected_behavior = 'unsupported_location')
        OR (judge = 'correctness' AND len(expected_facts) = 0) AS is_auto
    FROM (SELECT *, unnest(['safety', 'relevance_to_query', 'correctness', 'no_fabricated_destinations',
        'actionable_vacation_recommendation', 'tool_usage_validator']) AS judge FROM _answers)
), replies AS (
    SELECT * FROM judge_replies
    QUALIFY row_number() OVER (
        PARTITION BY run_id, ordinal, judge ORDER BY verdict IS NULL, replied_at DESC, reply_id DESC) = 1
)
SELECT traced, trace_id, judge,
    CASE WHEN is_auto THEN 'auto' WHEN verdict IS NOT NULL THEN 'model' WHEN replied_at IS NULL THEN 'missing'
        ELSE 'error' END AS origin,
    if(is_auto, 'yes', verdict) AS value, if(origin = 'model', replies.reply_id, NULL) AS reply_id
FROM requests LEFT JOIN replies USING (run_id, ordinal, judge)
