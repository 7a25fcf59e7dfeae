-- uses: _lines
WITH source AS (
    SELECT *, to_json([[m.role, m.content] FOR m IN messages])::VARCHAR AS request FROM _lines WHERE valid
    QUALIFY line_no = max(line_no) OVER (PARTITION BY set_id, request)
), target AS (
    SELECT *, to_json([[m.role, m.content] FOR m IN messages])::VARCHAR AS request FROM eval_examples
), merged AS (
    SELECT set_id, ordinal, if(line_no IS NULL, 'kept', 'updated') AS action, line_no, t.tags.example_id AS example_id,
        if(line_no IS NULL, t.spec, s.spec) AS spec
    FROM target t LEFT JOIN source s USING (set_id, request)
    UNION ALL
    SELECT set_id, coalesce((SELECT max(ordinal) FROM target t WHERE t.set_id = s.set_id), -1)
        + row_number() OVER (PARTITION BY set_id ORDER BY line_no), 'inserted', line_no, NULL, spec
    FROM source s ANTI JOIN target USING (set_id, request)
)
SELECT set_id, ordinal, action, line_no, example_id, spec.category AS category, spec.locations AS locations,
    spec.tool_match_mode AS tool_match_mode
FROM merged
