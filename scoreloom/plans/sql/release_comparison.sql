WITH releases AS (
    SELECT agent_name, git_sha, min(started_at) AS first_seen, sum(coalesce(num_passed, 0))::BIGINT AS n_passed,
        sum(coalesce(num_passed, 0) + coalesce(num_failed, 0))::BIGINT AS n_judged
    FROM eval_runs
    WHERE status = 'SUCCESS' AND git_sha IS NOT NULL AND notes IS DISTINCT FROM 'run_type=dry_run'
    GROUP BY ALL HAVING n_judged > 0
), neighbours AS (
    SELECT *, lag(git_sha) OVER series AS previous_sha, lag(n_passed) OVER series AS k, lag(n_judged) OVER series AS n
    FROM releases WINDOW series AS (PARTITION BY agent_name ORDER BY first_seen, git_sha)
)
SELECT agent_name, git_sha, first_seen, n_passed, n_judged, n_passed / n_judged AS pass_rate, previous_sha,
    CASE WHEN p > 0 AND p < 1 THEN (pass_rate - k / n) / sqrt(p * (1 - p) * (1 / n_judged + 1 / n)) END AS z_score,
    coalesce(z_score < -2, false) AS regressed
FROM (SELECT *, (n_passed + k) / (n_judged + n) AS p FROM neighbours)
