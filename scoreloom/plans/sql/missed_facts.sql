-- uses: _coverage, pair_results
WITH counted AS (
    SELECT agent_name, fact, count(*) AS n_expected, count(*) FILTER (list_contains(missed, fact)) AS n_missed
    FROM (SELECT trace_id, missed, unnest(list_distinct(expected)) AS fact FROM _coverage WHERE traced)
    JOIN pair_results USING (trace_id) GROUP BY ALL
)
SELECT agent_name, fact, (row_number() OVER (PARTITION BY agent_name ORDER BY n_missed DESC, fact))::INT AS position,
    n_expected, n_missed, n_missed / n_expected AS miss_rate
FROM counted
WHERE n_missed > 0
QUALIFY position <= 10
