-- uses: judge_verdicts, pair_results
SELECT run_id, judge, count(*) AS n_open
FROM judge_verdicts JOIN pair_results USING (trace_id)
WHERE origin IN ('error', 'missing')
GROUP BY ALL
