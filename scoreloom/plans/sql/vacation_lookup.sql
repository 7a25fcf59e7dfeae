-- uses: _tool_calls, _cities, _vacation
SELECT trace_id, position, best IS NOT NULL AS found,
    CASE WHEN best IS NOT NULL
        THEN 'Best months to visit ' || argument_title || ': ' || array_to_string(best_names, ', ') || '. '
            || description || ' Months to avoid: ' || array_to_string(avoid_names, ', ') || '. ' || avoid_reason
        ELSE 'No vacation data for ''' || argument || '''. Supported cities: ' || coalesce(supported, '') || '.'
    END AS reply
FROM _tool_calls
LEFT JOIN _vacation USING (data_file, city)
LEFT JOIN (
    SELECT data_file, string_agg(title, ', ' ORDER BY nth) AS supported
    FROM _cities WHERE section = 'vacation_data' GROUP BY data_file
) USING (data_file)
WHERE tool = 'get_vacation_suggestions'
