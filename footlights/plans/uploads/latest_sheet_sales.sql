-- The latest spreadsheet row per day, event and city, with the time it was read.
SELECT d AS sale_date, event_id, city, trimmed(cell(header, cells, 'event_name')) AS event_name,
       as_count(sheet_digits(cell(header, cells, 'tickets_sold'))) AS tickets_sold,
       as_money(sheet_digits(cell(header, cells, 'revenue'))) AS revenue,
       as_money(sheet_digits(cell(header, cells, 'refunds'))) AS refunds,
       trimmed(coalesce(cell(header, cells, 'currency'), 'RUB')) AS currency, read_at
FROM sheet_rows
WHERE tab = 'sales' AND d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d, event_id, city ORDER BY version DESC) = 1
