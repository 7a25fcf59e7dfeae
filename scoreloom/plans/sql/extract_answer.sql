-- uses: _calls
SELECT call_id,
    CASE
        WHEN doc IS NULL THEN 'invalid'
        WHEN json_array_length(doc, '$.messages') > 0 THEN 'messages'
        WHEN json_array_length(doc, '$.predictions') > 0 THEN 'predictions'
        ELSE 'body'
    END AS shape,
    CASE shape
        WHEN 'messages' THEN if(json_exists(doc, '$.messages[#-1].content'), doc ->> '$.messages[#-1].content', '')
        WHEN 'predictions' THEN if(
            json_type(doc, '$.predictions[0].content') = 'VARCHAR' AND (doc ->> '$.predictions[0].content') <> '',
            doc ->> '$.predictions[0].content', coalesce(doc ->> '$.predictions[0]', 'null'))
        WHEN 'body' THEN body
    END AS answer
FROM _calls
WHERE status < 400
