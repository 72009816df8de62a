-- The latest spreadsheet row of every event.
SELECT event_id, trimmed(cell(header, cells, 'event_name')) AS event_name, d AS start_date, city,
       as_count(sheet_digits(cell(header, cells, 'tickets_total'))) AS tickets_total,
       as_count(sheet_digits(cell(header, cells, 'tickets_left'))) AS tickets_left
FROM sheet_rows
WHERE tab = 'events' AND d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY version DESC) = 1
