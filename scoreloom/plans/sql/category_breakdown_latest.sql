-- uses: latest_run
WITH categories AS (
    SELECT category, count(*) AS n_examples, avg(coalesce(overall_pass, false)::INT) AS pass_rate,
        avg(if(isnan(latency_ms), NULL, latency_ms)) AS avg_latency_ms,
        avg(if(isnan(estimated_cost_usd), NULL, estimated_cost_usd)) AS avg_cost_usd
    FROM eval_results SEMI JOIN latest_run USING (run_id) GROUP BY category
)
SELECT category, (row_number() OVER (ORDER BY pass_rate, category NULLS FIRST))::INT AS position, * EXCLUDE (category)
FROM categories
