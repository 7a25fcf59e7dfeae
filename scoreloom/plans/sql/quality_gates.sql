-- uses: _runs
SELECT run_id, agent_name,
    if(overall_pass_rate < 0.9, ['pass_rate'], []) || if(p90_latency_ms > 6000, ['p90_latency'], [])
        || if(avg_cost_usd > 0.02, ['avg_cost'], []) AS violations,
    len(violations) = 0 AS passed,
    nullif(concat_ws(chr(10),
        if(overall_pass_rate < 0.9,
            'pass_rate ' || (overall_pass_rate * 100)::VARCHAR::DECIMAL(18, 2) || '% < required 90.00%', NULL),
        if(p90_latency_ms > 6000, 'p90 latency ' || round(p90_latency_ms)::BIGINT || 'ms > budget 6000ms', NULL),
        if(avg_cost_usd > 0.02, 'avg cost $' || avg_cost_usd::VARCHAR::DECIMAL(18, 4) || ' > budget $0.0200', NULL)
    ), '') AS message
FROM _runs
