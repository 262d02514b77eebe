-- dedupe_phrases
SELECT DISTINCT * FROM phrases
