-- uses: _example_verdicts
WITH turned AS (
    SELECT run_id, example_id, agent_name, started_at, lag(run_id) OVER series AS previous_run_id,
        git_sha <> lag(git_sha) OVER series AS code_changed
    FROM _example_verdicts
    WINDOW series AS (PARTITION BY agent_name, example_id ORDER BY started_at, run_id)
    QUALIFY NOT passed AND lag(passed) OVER series
)
SELECT turned.*, list_sort(list_distinct(list(if(pass_fail = 'fail', scorer_name, NULL)))) AS failed_scorers
FROM turned LEFT JOIN eval_scores_long USING (run_id, example_id)
GROUP BY ALL
