-- The data rows with an event and a city of the reads whose header is sound.
WITH numbered AS (
    SELECT tab, read_at, read_id, list_transform(grid[1], lambda h: folded(h)) AS header,
           generate_subscripts(grid, 1) AS row_no, unnest(grid) AS cells
    FROM sheet_reads
    WHERE read_id IN (SELECT read_id FROM sheet_header_check WHERE passed)
), named AS (
    SELECT *, trimmed(cell(header, cells, 'event_id')) AS event_id,
           folded(cell(header, cells, 'city')) AS city,
           trimmed(cell(header, cells, if(tab = 'sales', 'date', 'event_date'))) AS typed_day
    FROM numbered
    WHERE row_no > 1
)
SELECT *, (read_at, read_id, row_no) AS version,
       coalesce(date_text(typed_day, '%Y-%m-%d'), date_text(typed_day, '%d.%m.%Y'),
                date_text(typed_day, '%d/%m/%Y'), date_text(typed_day, '%m/%d/%Y')) AS d
FROM named
WHERE event_id <> '' AND city <> ''
