SELECT * REPLACE (
    if(isfinite(input_usd_per_1m), input_usd_per_1m, NULL) AS input_usd_per_1m,
    if(isfinite(output_usd_per_1m), output_usd_per_1m, NULL) AS output_usd_per_1m)
FROM agent_configs
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY agent_name)
