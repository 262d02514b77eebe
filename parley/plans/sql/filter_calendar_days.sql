-- filter_calendar_days
SELECT * FROM dialogs WHERE startedat >= TIMESTAMP '2026-01-04 00:00:00'
