-- assemble_transcripts
SELECT dialog_entityid AS dialog_id, coalesce(string_agg(speakertype || ': ' || text, chr(10) ORDER BY startedat ASC NULLS FIRST, speakertype ASC, text ASC) FILTER (WHERE speakertype IS NOT NULL AND text IS NOT NULL), '') AS full_dialog_text
FROM phrases
WHERE dialog_entityid IN (SELECT object_id FROM dialogs WHERE split_entityid = '5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52')
GROUP BY dialog_entityid
