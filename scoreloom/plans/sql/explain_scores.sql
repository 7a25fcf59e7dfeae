-- uses: _configs, decode_payload, token_cost
WITH prices AS (
    SELECT agent_name,
        [regexp_replace(price::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1')
            FOR price IN [input_usd_per_1m, output_usd_per_1m]] AS written
    FROM _configs
)
SELECT trace_id,
    coalesce(round_even(reported_latency_ms, 0)::HUGEINT || 'ms observed vs 6000ms budget.', 'No latency captured.')
        AS latency_rationale,
    CASE basis
        WHEN 'exact' THEN 'Exact cost reported by trace.'
        WHEN 'priced' THEN 'Computed from ' || token_cost.usage_source || ' token counts using configured pricing ($'
            || written[1] || '/1M in, $' || written[2] || '/1M out).'
        WHEN 'insufficient' THEN 'Insufficient data to compute cost.'
        ELSE 'No token usage available from trace or endpoint response.'
    END AS cost_rationale
FROM decode_payload JOIN token_cost USING (trace_id) LEFT JOIN prices USING (agent_name)
