-- uses: _cities
SELECT data_file, city, month::INT AS month, entry ->> ('$."' || month || '"') AS weather
FROM (SELECT *, unnest(range(1, 13)) AS month FROM _cities WHERE section = 'weather_data')
WHERE weather IS NOT NULL
