-- transcript_length_profile
WITH p AS (
  SELECT DISTINCT object_id, dialog_entityid, startedat, speakertype, text FROM phrases
)
SELECT dialog_entityid AS dialog_id, count(*) AS n_phrases, count(text) AS n_text,
       coalesce(sum(length(text)), 0) AS n_chars, count(DISTINCT speakertype)::INTEGER AS n_speakers,
       min(startedat) AS first_time, max(startedat) AS last_time
FROM p GROUP BY dialog_entityid
