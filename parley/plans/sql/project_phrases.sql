-- project_phrases
SELECT dialog_entityid AS dialog_id, startedat AS phrase_time, speakertype, text FROM phrases
