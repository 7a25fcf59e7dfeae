-- uses: _example_verdicts
WITH compared AS (
    SELECT *, passed <> lag(passed) OVER (PARTITION BY agent_name, git_sha, example_id ORDER BY started_at, run_id)
        AS flipped
    FROM _example_verdicts WHERE git_sha IS NOT NULL
)
SELECT agent_name, git_sha, example_id, count(*) AS n_runs, count(*) FILTER (NOT passed) AS n_failed,
    count(*) FILTER (flipped) AS n_flips, avg(flipped::INT) AS flip_rate
FROM compared
GROUP BY ALL
HAVING count(DISTINCT passed) = 2
