WITH assembled AS (
    SELECT conv_id,
        list(struct_pack(role, text) ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS messages
    FROM (SELECT DISTINCT * FROM conversations) GROUP BY conv_id
), measured AS (
    SELECT *, length(array_to_string([coalesce(m.text, '') FOR m IN messages], chr(10))) AS n_chars FROM assembled
)
SELECT conv_id, len(messages) AS n_messages,
    coalesce([m.text FOR m IN messages IF m.role = 'user'][-1], '') AS last_user_message,
    messages[-1].text AS last_message, if(n_chars = 0, 0, greatest(1, n_chars // 4)) AS input_tokens
FROM measured
