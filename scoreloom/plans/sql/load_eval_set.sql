-- uses: _lines, _truth
WITH numbered AS (
    SELECT *, CASE WHEN valid THEN row_number() OVER (PARTITION BY set_id, valid ORDER BY line_no) - 1 END AS ordinal
    FROM _lines
)
SELECT set_id, line_no, valid, ordinal, coalesce(tagged_id, 'row_' || ordinal) AS example_id,
    l.spec.category AS category, len(messages)::INT AS n_messages, expected_facts, expected_keywords, expected_key_facts
FROM numbered l
LEFT JOIN (SELECT *, true AS for_valid FROM _truth WHERE month = 1) t
    ON t.agent_name = l.agent_name AND t.spec IS NOT DISTINCT FROM l.spec AND for_valid = valid
