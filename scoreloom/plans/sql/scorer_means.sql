-- uses: scores_long
SELECT run_id, scorer_name, count(*) AS n_feedback, count(*) - count(value) AS n_errors,
    avg(numeric_value) AS mean_value, avg((pass_fail = 'pass')::INT) AS pass_rate
FROM scores_long
WHERE scorer_name IS NOT NULL
GROUP BY ALL
