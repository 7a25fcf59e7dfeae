WITH failures AS (
    SELECT *, count(*) OVER (PARTITION BY agent_name, run_id, example_id) AS n_scorers,
        count(DISTINCT (run_id, example_id)) OVER (PARTITION BY agent_name) AS n_cases
    FROM (SELECT DISTINCT agent_name, run_id, example_id, scorer_name FROM eval_scores_long WHERE pass_fail = 'fail')
)
SELECT agent_name, scorer_name, count(*) AS n_failed, count(*) FILTER (n_scorers = 1) AS n_sole,
    count(*) / max(n_cases) AS share_of_failures
FROM failures
GROUP BY ALL
