-- The latest planned figures per day, event and city.
WITH files AS (
    SELECT landed_at, file_id, list_transform(
        list_filter(
            regexp_extract_all(body, '("([^"]|"")*")?[^,\r\n]*(,("([^"]|"")*")?[^,\r\n]*)*'),
            lambda record: record <> ''),
        lambda record: list_transform(
            regexp_extract_all(',' || record, ',("([^"]|"")*"|[^,]*)', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))) AS grid
    FROM report_files
    WHERE kind = 'plan'
), records AS (
    SELECT landed_at, file_id, grid[1] AS header,
           generate_subscripts(grid, 1) AS record_no, unnest(grid) AS cells
    FROM files
)
SELECT date_text(trimmed(cell(header, cells, 'sales_date')), '%Y-%m-%d') AS sales_date,
       trimmed(cell(header, cells, 'event_id')) AS event_id,
       folded(cell(header, cells, 'city')) AS city,
       coalesce(integer_text(cell(header, cells, 'plan_tickets')), 0) AS plan_tickets,
       as_money(coalesce(number_digits(cell(header, cells, 'plan_revenue')), '0')) AS plan_revenue
FROM records
WHERE record_no > 1 AND sales_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sales_date, event_id, city
                           ORDER BY landed_at DESC, file_id DESC, record_no DESC) = 1
