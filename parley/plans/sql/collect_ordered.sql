-- collect_ordered
WITH j AS (
  SELECT d.object_id AS dialog_id, p.startedat, p.speakertype, p.text
  FROM dialogs d
  LEFT JOIN phrases p ON p.dialog_entityid = d.object_id AND p.text IS NOT NULL
  WHERE d.split_entityid = '5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52' AND d.startedat >= TIMESTAMP '2026-01-04 00:00:00'
)
SELECT dialog_id,
       coalesce(list(speakertype || ': ' || text ORDER BY startedat ASC NULLS FIRST, speakertype ASC, text ASC) FILTER (WHERE speakertype IS NOT NULL AND text IS NOT NULL),
                []::VARCHAR[]) AS lines
FROM j GROUP BY dialog_id
