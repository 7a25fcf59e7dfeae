-- uses: _answers, _month_ranges
WITH searched AS (
    SELECT *, lower(scored_text) AS lowered,
        if(len(expected_key_facts) > 0, expected_key_facts, expected_facts) AS expected,
        translate(lowered || ' ' || array_to_string(coalesce(months, []), ' '), '° ', '') AS text
    FROM _answers LEFT JOIN _month_ranges USING (scored_text)
)
SELECT traced, trace_id, expected, len(expected)::INT AS n_expected,
    [fact FOR fact IN expected IF NOT contains(text, translate(lower(fact), '° ', ''))] AS missed,
    (n_expected - len(missed))::INT AS n_matched,
    if(n_expected = 0, 1, round_even(n_matched / n_expected, 3)) AS ratio,
    CASE
        WHEN spec.expected_behavior IN ('no_tool_needed', 'unsupported_location') THEN spec.expected_behavior
        WHEN n_expected = 0 THEN 'no_facts'
        WHEN spec.tool_match_mode <> 'all' THEN 'any'
        ELSE 'all'
    END AS rule,
    if(CASE rule
        WHEN 'unsupported_location' THEN
            len([city FOR city IN weather_cities IF contains(lowered, city) AND NOT list_contains(requested, city)]) > 0
            AND NOT (len([city FOR city IN requested IF contains(lowered, city)]) > 0
                AND regexp_matches(lowered, 'avg |best months'))
        WHEN 'all' THEN n_matched / n_expected >= 0.99
        WHEN 'any' THEN n_matched > 0
        ELSE true
    END, 'yes', 'no') AS verdict
FROM searched
