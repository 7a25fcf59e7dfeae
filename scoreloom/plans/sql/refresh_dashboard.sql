-- uses: latest_run, run_trend, scorer_pass_rate_trend, category_breakdown_latest, failing_examples_latest, deviation
SELECT *,
    (SELECT count(*) FROM run_trend) AS trend_rows,
    (SELECT count(*) FROM scorer_pass_rate_trend) AS scorer_rows,
    (SELECT count(*) FROM category_breakdown_latest) AS category_rows,
    (SELECT count(*) FROM failing_examples_latest) AS failing_rows,
    (SELECT count(*) FROM deviation) AS deviation_rows
FROM latest_run
