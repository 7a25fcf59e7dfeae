-- uses: _tool_calls, _cities, _weather, _months
SELECT trace_id, position, weather IS NOT NULL AS found,
    CASE WHEN weather IS NOT NULL
        THEN 'Weather in ' || argument_title || ' this month (' || _months.title || '): ' || weather || '.'
        ELSE 'No weather data for ''' || argument || '''. Supported cities: ' || coalesce(supported, '') || '.'
    END AS reply
FROM _tool_calls
JOIN _months USING (month)
LEFT JOIN _weather USING (data_file, city, month)
LEFT JOIN (
    SELECT data_file, string_agg(title, ', ' ORDER BY nth) AS supported
    FROM _cities WHERE section = 'weather_data' GROUP BY data_file
) USING (data_file)
WHERE tool = 'get_current_weather'
