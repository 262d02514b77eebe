-- backfill_transcripts
SELECT DATE '2026-01-09' AS run_date, d.object_id AS dialog_id,
       coalesce(string_agg(p.speakertype || ': ' || text, chr(10)
         ORDER BY p.startedat ASC NULLS FIRST, p.speakertype ASC, p.text ASC)
         FILTER (WHERE p.speakertype IS NOT NULL AND p.text IS NOT NULL), '') AS full_dialog_text
FROM dialogs d
LEFT JOIN phrases p ON p.dialog_entityid = d.object_id AND p.text IS NOT NULL
                   AND p.loaded_at <= TIMESTAMP '2026-01-09 03:00:00'
WHERE d.split_entityid = '5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52' AND d.startedat >= TIMESTAMP '2026-01-02 00:00:00'
  AND d.loaded_at <= TIMESTAMP '2026-01-09 03:00:00'
GROUP BY d.object_id
UNION ALL
SELECT DATE '2026-01-10' AS run_date, d.object_id AS dialog_id,
       coalesce(string_agg(p.speakertype || ': ' || text, chr(10)
         ORDER BY p.startedat ASC NULLS FIRST, p.speakertype ASC, p.text ASC)
         FILTER (WHERE p.speakertype IS NOT NULL AND p.text IS NOT NULL), '') AS full_dialog_text
FROM dialogs d
LEFT JOIN phrases p ON p.dialog_entityid = d.object_id AND p.text IS NOT NULL
                   AND p.loaded_at <= TIMESTAMP '2026-01-10 03:00:00'
WHERE d.split_entityid = '5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52' AND d.startedat >= TIMESTAMP '2026-01-03 00:00:00'
  AND d.loaded_at <= TIMESTAMP '2026-01-10 03:00:00'
GROUP BY d.object_id
UNION ALL
SELECT DATE '2026-01-11' AS run_date, d.object_id AS dialog_id,
       coalesce(string_agg(p.speakertype || ': ' || text, chr(10)
         ORDER BY p.startedat ASC NULLS FIRST, p.speakertype ASC, p.text ASC)
         FILTER (WHERE p.speakertype IS NOT NULL AND p.text IS NOT NULL), '') AS full_dialog_text
FROM dialogs d
LEFT JOIN phrases p ON p.dialog_entityid = d.object_id AND p.text IS NOT NULL
                   AND p.loaded_at <= TIMESTAMP '2026-01-11 03:00:00'
WHERE d.split_entityid = '5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52' AND d.startedat >= TIMESTAMP '2026-01-04 00:00:00'
  AND d.loaded_at <= TIMESTAMP '2026-01-11 03:00:00'
GROUP BY d.object_id
