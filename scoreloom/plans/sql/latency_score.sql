-- uses: decode_payload
SELECT trace_id, round_even(reported_latency_ms::DECIMAL(30, 9), 1)::DOUBLE AS latency_ms,
    CASE WHEN reported_latency_ms <= 6000 THEN 'yes' WHEN reported_latency_ms > 6000 THEN 'no' END AS within_budget,
    CASE WHEN reported_latency_ms IS NULL THEN 'No latency captured.' END AS error
FROM decode_payload
