-- call_usage_by_day
WITH c AS (SELECT DISTINCT * FROM model_calls),
r AS (
  SELECT *, CASE WHEN status BETWEEN 200 AND 299 THEN CASE WHEN json_valid(body) AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
            THEN json_extract_string(body, '$.choices[0].message.content') END END AS reply FROM c
),
k AS (
  SELECT *, coalesce(status BETWEEN 200 AND 299 AND reply IS NOT NULL, false) AS ok FROM r
)
SELECT run_date, count(*) AS n_calls, count(DISTINCT dialog_id) AS n_dialogs,
       count(*) FILTER (WHERE ok) AS n_ok,
       coalesce(sum(CASE WHEN ok AND json_type(body, '$.usage.total_tokens') IN ('BIGINT', 'UBIGINT')
                         THEN json_extract(body, '$.usage.total_tokens')::BIGINT ELSE 0 END), 0) AS total_tokens
FROM k GROUP BY run_date
