-- uses: pair_results, scores_long
SELECT run_date, scorer_name, count(*) AS n_rows, count(DISTINCT trace_id) AS n_traces,
    count(*) FILTER (pass_fail = 'pass') AS n_pass, count(*) FILTER (pass_fail = 'fail') AS n_fail,
    sum(numeric_value) AS numeric_sum
FROM scores_long JOIN pair_results USING (trace_id)
WHERE scorer_name IS NOT NULL
GROUP BY ALL
