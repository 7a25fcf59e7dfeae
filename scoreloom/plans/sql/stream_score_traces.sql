-- uses: pair_results, _coverage, latency_score, resolve_usage, token_cost
SELECT trace_id, run_id, verdict AS fact_verdict, ratio AS coverage_ratio, within_budget, total_tokens,
    estimated_cost_usd
FROM pair_results
JOIN _coverage USING (trace_id)
JOIN latency_score USING (trace_id)
JOIN resolve_usage USING (trace_id)
JOIN token_cost USING (trace_id)
WHERE traced
