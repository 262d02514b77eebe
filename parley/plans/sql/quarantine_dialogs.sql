-- quarantine_dialogs
SELECT d.*,
  CASE WHEN d.startedat IS NULL THEN 'null_start'
       WHEN d.split_entityid IS NULL THEN 'null_split'
       WHEN d.split_entityid NOT IN (SELECT split_entityid FROM splits) THEN 'unknown_split'
       WHEN d.startedat > d.loaded_at THEN 'start_after_load' END AS reason
FROM dialogs d
WHERE d.startedat IS NULL OR d.split_entityid IS NULL
   OR d.split_entityid NOT IN (SELECT split_entityid FROM splits)
   OR d.startedat > d.loaded_at
