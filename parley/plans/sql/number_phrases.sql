-- number_phrases
WITH j AS (
SELECT d.object_id AS dialog_id, p.object_id AS phrase_id, p.startedat AS phrase_time,
       p.speakertype, p.text
FROM dialogs d
LEFT JOIN phrases p ON p.dialog_entityid = d.object_id AND p.text IS NOT NULL
WHERE d.split_entityid = '5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52' AND d.startedat >= TIMESTAMP '2026-01-04 00:00:00'
)
SELECT *, row_number() OVER (
  PARTITION BY dialog_id
  ORDER BY phrase_time ASC NULLS FIRST, speakertype ASC NULLS FIRST, text ASC NULLS FIRST,
           phrase_id ASC NULLS FIRST)::INTEGER AS phrase_order
FROM j
