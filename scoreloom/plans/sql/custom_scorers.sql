-- uses: pair_results, decode_payload
WITH answers AS (
    SELECT trace_id, answer, [location FOR location IN coalesce(spec.locations, []) IF NOT contains(
        lower(coalesce(answer, '')), lower(regexp_replace(location, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')))] AS omitted
    FROM pair_results JOIN decode_payload USING (trace_id) JOIN eval_examples USING (record_id)
)
SELECT trace_id, 'names_locations' AS scorer_name, if(len(omitted) = 0, 'yes', 'no') AS value, false AS is_error
FROM answers
UNION ALL SELECT trace_id, 'answer_size', NULL, true FROM answers WHERE answer IS NULL
UNION ALL SELECT trace_id, 'answer_chars', length(answer)::VARCHAR, false FROM answers WHERE answer IS NOT NULL
UNION ALL SELECT trace_id, 'answer_fits', if(length(answer) <= 4000, 'yes', 'no'), false
    FROM answers WHERE answer IS NOT NULL
