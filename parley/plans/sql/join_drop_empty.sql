-- join_drop_empty
SELECT d.object_id AS dialog_id, p.object_id AS phrase_id, p.startedat AS phrase_time,
       p.speakertype, p.text
FROM dialogs d
INNER JOIN phrases p ON p.dialog_entityid = d.object_id AND p.text IS NOT NULL
WHERE d.split_entityid = '5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52' AND d.startedat >= TIMESTAMP '2026-01-04 15:30:00'
