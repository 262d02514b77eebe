-- extract_bracket_json
WITH c AS (SELECT DISTINCT * FROM model_calls WHERE run_date = DATE '2026-01-11'),
g AS (SELECT dialog_id, count(*)::INTEGER AS n_attempts FROM c GROUP BY dialog_id),
s AS (
  SELECT *, row_number() OVER (PARTITION BY dialog_id ORDER BY attempt, requested_at, call_id) AS rn
  FROM c WHERE status BETWEEN 200 AND 299 AND attempt BETWEEN 1 AND 3
),
f AS (
  SELECT g.dialog_id, g.n_attempts, s.attempt AS success_attempt, CASE WHEN json_valid(s.body) AND json_type(s.body, '$.choices[0].message.content') = 'VARCHAR'
            THEN json_extract_string(s.body, '$.choices[0].message.content') END AS reply
  FROM g LEFT JOIN s ON s.dialog_id = g.dialog_id AND s.rn = 1
),
b AS (
  SELECT dialog_id, reply, strpos(reply, '[') AS s,
         length(regexp_extract(reply, '^([^\]]*\](?:[^\n]*\])?)', 1)) AS e
  FROM f WHERE reply IS NOT NULL
)
SELECT dialog_id,
       CASE WHEN s = 0 OR strpos(reply, ']') = 0 THEN NULL
            WHEN e < s THEN ''
            ELSE substr(reply, s, e - s + 1) END AS candidate
FROM b
