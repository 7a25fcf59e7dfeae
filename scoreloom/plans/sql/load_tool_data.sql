-- uses: _cities, _weather, _vacation
WITH grid AS (
    SELECT data_file, city, unnest(range(1, 13))::INT AS month FROM (SELECT DISTINCT data_file, city FROM _cities)
)
SELECT data_file, city AS location, month, weather, list_contains(best, month) AS is_best,
    list_contains(avoid, month) AS is_avoid, description, avoid_reason
FROM grid
LEFT JOIN _weather USING (data_file, city, month)
LEFT JOIN _vacation USING (data_file, city)
