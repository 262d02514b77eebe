-- call_error_summary
WITH c AS (SELECT DISTINCT * FROM model_calls)
SELECT run_date, status, count(*) AS n_calls, count(DISTINCT dialog_id) AS n_dialogs,
       max(attempt) AS max_attempt
FROM c WHERE status IS NULL OR status NOT BETWEEN 200 AND 299
GROUP BY run_date, status
