-- uses: pair_results, decode_payload, scores_long
SELECT *
FROM pair_results JOIN decode_payload USING (trace_id)
LEFT JOIN (
    SELECT trace_id, bool_and(pass_fail = 'pass') AS overall_pass,
        last(numeric_value ORDER BY position) FILTER (scorer_name = 'estimated_cost_usd') AS estimated_cost_usd
    FROM scores_long GROUP BY trace_id
) USING (trace_id)
