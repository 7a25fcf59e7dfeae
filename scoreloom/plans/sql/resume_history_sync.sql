-- uses: run_summary, scores_long
WITH stopped AS (SELECT * FROM eval_runs WHERE status IN ('RUNNING', 'FAILED'))
SELECT h.run_id, tracking_run_id, 'SUCCESS' AS status, s.num_examples, s.overall_pass_rate, s.p90_latency_ms,
    s.num_examples::BIGINT AS n_results,
    (SELECT count(scorer_name) FROM scores_long l WHERE l.run_id = s.run_id) AS n_scores
FROM stopped h JOIN run_summary s ON s.run_id = tracking_run_id
UNION ALL
SELECT h.run_id, tracking_run_id, 'FAILED', h.num_examples, h.overall_pass_rate, h.p90_latency_ms,
    (SELECT count(*) FROM eval_results r WHERE r.run_id = h.run_id),
    (SELECT count(*) FROM eval_scores_long l WHERE l.run_id = h.run_id)
FROM stopped h ANTI JOIN run_summary s ON s.run_id = tracking_run_id
