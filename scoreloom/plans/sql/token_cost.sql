-- uses: _traces, _configs, resolve_usage
SELECT trace_id, agent_name, usage_source,
    CASE
        WHEN usage_source IS NULL THEN 'no_usage'
        WHEN exact_cost_usd IS NOT NULL THEN 'exact'
        WHEN input_tokens + output_tokens + input_usd_per_1m + output_usd_per_1m IS NOT NULL THEN 'priced'
        ELSE 'insufficient'
    END AS basis,
    round_even(CASE basis
        WHEN 'exact' THEN exact_cost_usd
        WHEN 'priced' THEN (input_tokens * input_usd_per_1m + output_tokens * output_usd_per_1m) / 1000000
    END::DECIMAL(30, 14), 8)::DOUBLE AS estimated_cost_usd
FROM resolve_usage JOIN _traces USING (trace_id) LEFT JOIN _configs USING (agent_name)
