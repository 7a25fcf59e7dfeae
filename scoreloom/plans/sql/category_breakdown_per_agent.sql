-- uses: _runs
SELECT r.agent_name, category, run_id, count(*) AS n_examples, avg(coalesce(overall_pass, false)::INT) AS pass_rate,
    avg(if(isnan(latency_ms), NULL, latency_ms)) AS avg_latency_ms,
    avg(if(isnan(estimated_cost_usd), NULL, estimated_cost_usd)) AS avg_cost_usd,
    list_sort(list_distinct(list(if(NOT overall_pass, example_id, NULL)))) AS failing_examples
FROM eval_results JOIN (SELECT agent_name, arg_max(run_id, nth) AS run_id FROM _runs GROUP BY ALL) r USING (run_id)
GROUP BY ALL
