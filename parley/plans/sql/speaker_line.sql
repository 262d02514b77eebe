-- speaker_line
SELECT DISTINCT object_id, speakertype || ': ' || text AS line FROM phrases
