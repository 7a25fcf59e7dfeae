-- uses: call_outcomes
SELECT agent_name, run_source, n_retries > 0 OR outcome = 'exhausted' AS throttled, count(*) AS n_requests,
    count(*) FILTER (outcome <> 'ok') AS n_lost,
    count(*) FILTER (outcome = 'ok' AND latency_ms > 6000) AS n_over_budget,
    avg(latency_ms) FILTER (outcome = 'ok') AS avg_latency_ms, sum(backoff_s)::BIGINT AS backoff_s
FROM call_outcomes JOIN tracking_runs USING (run_id)
GROUP BY ALL
