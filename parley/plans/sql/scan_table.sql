-- scan_table
SELECT * FROM phrases
