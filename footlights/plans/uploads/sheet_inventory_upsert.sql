-- The latest spreadsheet stock of every event and city.
SELECT event_id, city,
       as_count(sheet_digits(cell(header, cells, 'tickets_total'))) AS tickets_total,
       as_count(sheet_digits(cell(header, cells, 'tickets_left'))) AS tickets_left,
       tickets_total - tickets_left AS tickets_sold
FROM sheet_rows
WHERE tab = 'inventory'
QUALIFY row_number() OVER (PARTITION BY event_id, city ORDER BY version DESC) = 1
