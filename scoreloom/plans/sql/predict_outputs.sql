-- uses: call_outcomes, extract_answer, extract_usage
SELECT run_id, ordinal,
    CASE WHEN outcome <> 'ok' THEN outcome WHEN usage_source IS NULL THEN 'bad_body' ELSE 'answered' END AS outcome,
    answer AS response, CASE WHEN usage_source IS NOT NULL THEN latency_ms END AS latency_ms,
    input_tokens, output_tokens, total_tokens, usage_source
FROM call_outcomes LEFT JOIN extract_answer USING (call_id) LEFT JOIN extract_usage USING (call_id)
