-- uses: _cities
SELECT data_file, city,
    coalesce((entry -> 'best_months')::INT[], []) AS best,
    coalesce((entry -> 'avoid_months')::INT[], []) AS avoid,
    [monthname(make_date(2000, m, 1)) FOR m IN best] AS best_names,
    [monthname(make_date(2000, m, 1)) FOR m IN avoid] AS avoid_names,
    coalesce(entry ->> 'description', '') AS description,
    coalesce(entry ->> 'avoid_reason', '') AS avoid_reason
FROM _cities
WHERE section = 'vacation_data'
