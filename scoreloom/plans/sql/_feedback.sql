-- uses: _answers, _coverage, _judgements, _verdict_words
WITH given(traced, trace_id, scorer_name, value, number) AS (
    SELECT traced, trace_id, 'tool_fact_coverage', verdict, NULL::DOUBLE FROM _coverage
    UNION ALL SELECT traced, trace_id, 'tool_fact_coverage_ratio', NULL, ratio FROM _coverage
    UNION ALL SELECT traced, trace_id, 'tool_trace_inspection', 'yes', NULL FROM _answers
    UNION ALL SELECT traced, trace_id, 'latency_ms', NULL, round_even(reported_latency_ms::DECIMAL(30, 9), 1)
        FROM _answers
    UNION ALL SELECT traced, trace_id, 'latency_within_budget', if(reported_latency_ms <= 6000, 'yes', 'no'), NULL
        FROM _answers WHERE reported_latency_ms IS NOT NULL
    UNION ALL SELECT traced, trace_id, 'input_tokens', NULL, input_tokens FROM _answers WHERE input_tokens IS NOT NULL
    UNION ALL SELECT traced, trace_id, 'output_tokens', NULL, output_tokens
        FROM _answers WHERE output_tokens IS NOT NULL
    UNION ALL SELECT traced, trace_id, 'total_tokens', NULL, total_tokens
        FROM _answers WHERE total_tokens IS NOT NULL OR usage_source IS NULL
    UNION ALL SELECT traced, trace_id, 'estimated_cost_usd', NULL, estimated_cost_usd
        FROM _answers WHERE usage_source IS NOT NULL
    UNION ALL SELECT traced, trace_id, 'token_usage_source', usage_source, NULL
        FROM _answers WHERE usage_source IS NOT NULL
    UNION ALL SELECT traced, trace_id, judge, value, NULL FROM _judgements
)
SELECT traced, trace_id, scorer_name, value, number AS numeric_value, pass_fail
FROM given
LEFT JOIN _verdict_words ON word = if(ends_with(scorer_name, '_tokens'), number::BIGINT::VARCHAR, lower(value))
