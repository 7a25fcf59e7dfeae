-- uses: pair_results, decode_payload, resolve_usage, token_cost, _outputs, _configs, _example_truth
-- All that the scorers see, for answers from traces and from the call log alike.
WITH recorded AS (
    SELECT true AS traced, trace_id, run_id, ordinal, record_id, month(run_date) AS month, scored_text,
        reported_latency_ms, u.input_tokens, u.output_tokens, u.total_tokens, u.usage_source, estimated_cost_usd
    FROM pair_results
    JOIN decode_payload USING (trace_id) JOIN resolve_usage u USING (trace_id) JOIN token_cost USING (trace_id)
    UNION ALL
    SELECT false, trace_id, run_id, ordinal, record_id, month(run_date), coalesce(response, ''), latency_ms,
        nullif(input_tokens, 0), if(input_tokens <> 0, output_tokens, NULL), if(input_tokens <> 0, total_tokens, NULL),
        if(input_tokens <> 0, usage_source, NULL),
        round_even((nullif(input_tokens, 0) * input_usd_per_1m + output_tokens * output_usd_per_1m) / 1000000, 8)
    FROM _outputs LEFT JOIN _configs USING (agent_name)
    WHERE outcome = 'answered'
)
SELECT * FROM recorded JOIN _example_truth USING (record_id, month)
