WITH sections AS (
    SELECT data_file, section, CASE WHEN json_valid(content) THEN content::JSON -> section END AS body
    FROM (SELECT *, unnest(['weather_data', 'vacation_data']) AS section FROM tool_data)
), cities AS (
    SELECT *, unnest(json_keys(body)) AS city, generate_subscripts(json_keys(body), 1) AS nth FROM sections
)
SELECT data_file, section, city, nth, body -> ('$."' || city || '"') AS entry,
    array_to_string([upper(part[1]) || lower(part[2:]) FOR part IN regexp_extract_all(city, '\pL+|\PL+')], '') AS title
FROM cities
