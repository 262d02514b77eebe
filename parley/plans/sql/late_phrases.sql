-- late_phrases
WITH p AS (
  SELECT DISTINCT object_id, dialog_entityid, startedat, loaded_at FROM phrases WHERE startedat IS NOT NULL
), d AS (
  SELECT dialog_entityid, epoch_us(loaded_at) - epoch_us(startedat) AS us FROM p
)
SELECT dialog_entityid AS dialog_id, count(*) AS n_late, max(us // 1000000) AS max_delay_seconds
FROM d WHERE us > 86400000000::BIGINT GROUP BY dialog_entityid
