-- uses: _stored_rows
SELECT table_name, coalesce(run_id, '') AS run_id, count(*) AS n_rows
FROM _stored_rows
WHERE is_dry IS NOT TRUE
GROUP BY ALL
