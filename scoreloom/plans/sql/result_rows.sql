-- uses: _logged_results, redact_text
SELECT trace_id, run_id, agent_name, example_id, category, expected_behavior, asked.redacted AS request,
    said.redacted AS response, latency_ms, input_tokens, output_tokens, total_tokens,
    usage_source AS token_usage_source, estimated_cost_usd, overall_pass
FROM _logged_results
JOIN redact_text asked ON asked.source = 'request' AND asked.id = record_id::VARCHAR
JOIN redact_text said ON said.source = 'response' AND said.id = trace_id
