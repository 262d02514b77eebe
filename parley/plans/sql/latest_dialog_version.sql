-- latest_dialog_version
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY loaded_at DESC) AS rn FROM dialogs
) WHERE rn = 1
