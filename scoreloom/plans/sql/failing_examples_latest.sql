-- uses: latest_run
SELECT (rank() OVER (ORDER BY category NULLS FIRST, example_id))::INT AS position, example_id, category, request,
    response, latency_ms, estimated_cost_usd
FROM eval_results SEMI JOIN latest_run USING (run_id)
WHERE NOT overall_pass
