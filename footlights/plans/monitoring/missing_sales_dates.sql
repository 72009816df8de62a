-- The last seven days with their number of report lines.
SELECT d, count(row_id) AS report_rows, count(row_id) = 0 AS is_missing
FROM (SELECT DATE '2026-01-20' - back::INTEGER AS d FROM range(7) days(back))
LEFT JOIN current_reports ON event_date = d
GROUP BY d
