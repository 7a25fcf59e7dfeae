-- uses: pair_results, _feedback
WITH kept AS (
    SELECT record_id FROM eval_examples QUALIFY dense_rank() OVER (PARTITION BY set_id ORDER BY ordinal) <= 3
)
SELECT trace_id, run_id, example_id, bool_and(pass_fail = 'pass') AS overall_pass,
    coalesce(list(scorer_name ORDER BY scorer_name) FILTER (pass_fail = 'fail'), []) AS failed_scorers,
    coalesce(list(scorer_name ORDER BY scorer_name) FILTER (value IS NULL AND numeric_value IS NULL), [])
        AS errored_scorers,
    'run_type=dry_run' AS notes
FROM pair_results JOIN kept USING (record_id) JOIN _feedback USING (trace_id)
WHERE traced
GROUP BY trace_id, run_id, example_id
