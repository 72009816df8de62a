-- The required headers that each spreadsheet read lacks.
WITH required(tab, names) AS (
    VALUES ('sales', ['date', 'event_id', 'city', 'tickets_sold', 'revenue']),
           ('events', ['event_id', 'event_name', 'event_date', 'city']),
           ('inventory', ['event_id', 'city'])
), checked AS (
    SELECT *, list_filter(names, lambda name: NOT list_contains(
        coalesce(list_transform(grid[1], lambda h: folded(h)), []), name)) AS lacking
    FROM sheet_reads JOIN required USING (tab)
)
SELECT read_id, tab, len(lacking) = 0 AS passed,
       coalesce(array_to_string(lacking, ','), '') AS missing,
       greatest(len(grid) - 1, 0) AS data_rows
FROM checked
