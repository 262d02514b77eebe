-- daily_prompt_volume
WITH ld AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY loaded_at DESC) AS rn FROM dialogs
  ) WHERE rn = 1
), p AS (
  SELECT DISTINCT object_id, dialog_entityid, text FROM phrases
), d AS (
  SELECT dialog_entityid, count(*) AS n, coalesce(sum(length(text)), 0) AS c FROM p GROUP BY dialog_entityid
)
SELECT ld.split_entityid, CAST(ld.startedat AS DATE) AS day, count(*) AS n_dialogs,
       coalesce(sum(d.n), 0) AS n_phrases, coalesce(sum(d.c), 0) AS n_chars
FROM ld LEFT JOIN d ON d.dialog_entityid = ld.object_id
WHERE ld.startedat IS NOT NULL
GROUP BY 1, 2
