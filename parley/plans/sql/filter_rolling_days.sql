-- filter_rolling_days
SELECT * FROM dialogs WHERE startedat >= TIMESTAMP '2026-01-04 15:30:00'
