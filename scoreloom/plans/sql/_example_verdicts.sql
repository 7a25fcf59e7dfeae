SELECT run_id, example_id, r.agent_name, started_at, git_sha, bool_and(overall_pass) AS passed
FROM eval_results JOIN eval_runs r USING (run_id)
GROUP BY ALL
HAVING passed IS NOT NULL
