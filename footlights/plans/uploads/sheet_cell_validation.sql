-- The faulty headers and cells of the sales tabs.
WITH reads AS (
    SELECT read_id, grid, grid[1] IS NOT DISTINCT FROM ['date', 'event_id', 'event_name', 'city',
           'tickets_sold', 'revenue', 'refunds', 'currency'] AS is_exact
    FROM sheet_reads
    WHERE tab = 'sales' AND len(grid) > 0
), numbered AS (
    SELECT read_id, grid[1] AS header, generate_subscripts(grid, 1) AS row_no, unnest(grid) AS cells
    FROM reads
    WHERE is_exact
), fields AS (
    SELECT read_id, row_no::INTEGER AS row_no, unnest(header) AS field,
           unnest(list_transform(header, lambda name, place: coalesce(cells[place], ''))) AS value
    FROM numbered
    WHERE row_no > 1
)
SELECT read_id, row_no, field, if(value = '', 'required', 'type') AS problem, value
FROM fields
WHERE CASE WHEN value = '' THEN field IN ('date', 'event_id', 'tickets_sold', 'revenue')
           WHEN field = 'date' THEN date_text(value, '%Y-%m-%d') IS NULL
           ELSE field IN ('tickets_sold', 'revenue', 'refunds') AND number_digits(value) IS NULL END
UNION ALL
SELECT read_id, 1, '', 'header', '' FROM reads WHERE NOT is_exact
