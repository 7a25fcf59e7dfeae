-- uses: _traces, pair_results, _verdict_words
WITH logged AS (
    SELECT trace_id, (generate_subscripts(assessments, 1) - 1)::INT AS position, unnest(assessments) AS a FROM _traces
)
SELECT trace_id, position, run_id, example_id, category, a.assessment_name AS scorer_name, a.feedback.value AS value,
    [x FOR x IN [try_cast(regexp_extract(
        a.feedback.value, '^[\s\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\p{Z}]*$', 1) AS DOUBLE)]
        IF isfinite(x)][1] AS numeric_value,
    pass_fail, a.rationale AS rationale
FROM logged JOIN pair_results USING (trace_id) LEFT JOIN _verdict_words ON word = lower(a.feedback.value)
WHERE a.feedback IS NOT NULL
