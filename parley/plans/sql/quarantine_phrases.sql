-- quarantine_phrases
WITH r AS (
  SELECT p.*,
    CASE WHEN p.dialog_entityid NOT IN (SELECT object_id FROM dialogs) THEN 'orphan'
         WHEN p.startedat IS NULL THEN 'null_time'
         WHEN p.speakertype IS NULL THEN 'null_speaker'
         WHEN p.text IS NULL THEN 'null_text'
         WHEN regexp_full_match(p.text, '[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'blank_text' END AS reason
  FROM phrases p
)
SELECT * FROM r WHERE reason IS NOT NULL
