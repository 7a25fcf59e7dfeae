WITH ratios AS (
    SELECT agent_name, category, date_trunc('week', timezone('UTC', created_at))::DATE AS week_start, numeric_value
    FROM eval_scores_long WHERE scorer_name = 'tool_fact_coverage_ratio' AND NOT isnan(numeric_value)
), weeks AS (
    SELECT agent_name, category, week_start, count(*) AS n, avg(numeric_value) AS mean_ratio FROM ratios GROUP BY ALL
)
SELECT w.*, avg(numeric_value) AS baseline_ratio,
    coalesce(avg(numeric_value) - mean_ratio - 0.05 >= 1e-9, false) AS drifting
FROM weeks w
LEFT JOIN ratios r ON r.agent_name = w.agent_name AND r.category IS NOT DISTINCT FROM w.category
    AND w.week_start - r.week_start BETWEEN 7 AND 28
GROUP BY w.agent_name, w.category, w.week_start, n, mean_ratio
