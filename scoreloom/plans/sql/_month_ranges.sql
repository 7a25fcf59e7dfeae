-- uses: decode_payload, predict_outputs, _months
WITH plain AS (
    -- Word boundaries are ASCII here, so other letters and spaces are replaced by ASCII ones first.
    SELECT scored_text, regexp_replace(
        regexp_replace(lower(scored_text), '[^\P{L}a-z]|\p{N}', 'x', 'g'), '[\s\p{Z}\v\x85]', ' ', 'g') AS text
    FROM (SELECT scored_text FROM decode_payload UNION SELECT response FROM predict_outputs)
), found AS (
    SELECT scored_text, regexp_extract_all(text, replace('\b(M) *(?:to|through|thru|until|-|–|—) *(M)\b', 'M',
        'january|february|march|april|may|june|july|august|september|october|november|december')) AS matches
    FROM plain
), steps AS (
    SELECT scored_text, nth, unnest(generate_series(a.month, if(b.month < a.month, b.month + 12, b.month))) AS step
    FROM (SELECT scored_text, generate_subscripts(matches, 1) AS nth, unnest(matches) AS written FROM found)
    JOIN _months a ON starts_with(written, a.name)
    JOIN _months b ON ends_with(written, b.name)
)
SELECT scored_text, max(nth)::INT AS n_ranges, list(name ORDER BY nth, step) AS months
FROM steps JOIN _months ON month = (step - 1) % 12 + 1
GROUP BY scored_text
