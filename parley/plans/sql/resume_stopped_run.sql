-- resume_stopped_run
WITH sel AS (
  SELECT DISTINCT object_id AS dialog_id FROM dialogs
  WHERE split_entityid = '5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52' AND startedat >= TIMESTAMP '2026-01-04 00:00:00'
), c AS (
  SELECT DISTINCT * FROM model_calls WHERE run_date = DATE '2026-01-11'
), a AS (
  SELECT dialog_id, count(*) AS n,
         bool_or(status BETWEEN 200 AND 299 AND attempt BETWEEN 1 AND 3) AS ok
  FROM c GROUP BY dialog_id
)
SELECT s.dialog_id, coalesce(a.n, 0)::INTEGER AS attempts_made
FROM sel s LEFT JOIN a ON a.dialog_id = s.dialog_id
WHERE NOT coalesce(a.ok, false) AND coalesce(a.n, 0) < 3
