-- Transcripts of one business line's dialogs started at or after :cutoff,
-- for dialogs with at least one phrase with text. Lines are speaker + ': ' +
-- text in phrase time order (NULL times first, ties by speaker, then text),
-- joined by LF; each line repeats once per qualifying dialog row.
WITH selected AS (
  SELECT object_id AS dialog_id, count(*) AS k
  FROM dialogs
  WHERE split_entityid = :split
    AND startedat >= CAST(:cutoff AS TIMESTAMP_NTZ)
  GROUP BY object_id
),
lines AS (
  SELECT p.dialog_entityid AS dialog_id,
         array_sort(collect_list(
           CASE WHEN p.speakertype IS NOT NULL
                THEN named_struct('timed', p.startedat IS NOT NULL, 't', p.startedat,
                                  's', p.speakertype, 'x', p.text)
           END)) AS items
  FROM phrases p
  LEFT SEMI JOIN selected s ON p.dialog_entityid = s.dialog_id
  WHERE p.text IS NOT NULL
  GROUP BY p.dialog_entityid
)
SELECT s.dialog_id,
       array_join(
         flatten(transform(l.items, i -> array_repeat(concat(i.s, ': ', i.x), CAST(s.k AS INT)))),
         '\n') AS full_dialog_text
FROM selected s
JOIN lines l ON s.dialog_id = l.dialog_id
