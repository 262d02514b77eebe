-- read_chat_response
WITH c AS (SELECT DISTINCT * FROM model_calls),
r AS (
  SELECT *, CASE WHEN status BETWEEN 200 AND 299 THEN CASE WHEN json_valid(body) AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
            THEN json_extract_string(body, '$.choices[0].message.content') END END AS reply FROM c
)
SELECT call_id, dialog_id,
       coalesce(status BETWEEN 200 AND 299 AND reply IS NOT NULL, false) AS ok,
       reply,
       CASE WHEN status BETWEEN 200 AND 299 AND reply IS NOT NULL THEN NULL
            WHEN status IS NULL THEN 'no_response'
            WHEN status BETWEEN 200 AND 299 THEN 'bad_body'
            ELSE body END AS error
FROM r
