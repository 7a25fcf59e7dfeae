-- uses: _configs
SELECT agent_name, date_trunc('month', timezone('UTC', created_at))::DATE AS month, token_usage_source, owner,
    count(*) AS n_examples, coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
    coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
    sum(if(isnan(estimated_cost_usd), NULL, estimated_cost_usd)) AS stored_cost_usd,
    sum((input_tokens * input_usd_per_1m + output_tokens * output_usd_per_1m) / 1000000) AS repriced_cost_usd
FROM (SELECT DISTINCT * FROM eval_results)
LEFT JOIN _configs USING (agent_name)
LEFT JOIN agent_registry USING (agent_name)
GROUP BY ALL
