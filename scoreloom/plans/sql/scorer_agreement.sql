WITH verdicts AS (
    SELECT run_id, example_id, scorer_name, bool_and(pass_fail = 'pass') AS passed
    FROM eval_scores_long WHERE pass_fail IN ('pass', 'fail') GROUP BY ALL
), cells AS (
    SELECT x.scorer_name AS scorer_a, y.scorer_name AS scorer_b,
        count(*) FILTER (x.passed AND y.passed) AS a, count(*) FILTER (x.passed AND NOT y.passed) AS b,
        count(*) FILTER (NOT x.passed AND y.passed) AS c, count(*) FILTER (NOT x.passed AND NOT y.passed) AS d
    FROM verdicts x JOIN verdicts y USING (run_id, example_id)
    WHERE x.scorer_name < y.scorer_name GROUP BY ALL
)
SELECT scorer_a, scorer_b, a AS both_pass, b AS only_a_passes, c AS only_b_passes, d AS both_fail,
    (a + d) / (a + b + c + d) AS agreement,
    2 * (a * d - b * c) / nullif((a + b) * (b + d) + (a + c) * (c + d), 0) AS kappa
FROM cells
