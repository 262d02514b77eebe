-- filter_text_present
SELECT * FROM phrases WHERE text IS NOT NULL
