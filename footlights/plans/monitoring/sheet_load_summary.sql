-- Per spreadsheet tab: reads and rows that could and could not be loaded, and its freshness.
WITH tabs AS (
    SELECT tab, count(read_id) AS reads, count(*) FILTER (NOT passed) AS refused_reads,
           total(if(passed, data_rows, 0)) AS offered_rows,
           max(read_at) FILTER (passed) AS last_read_at
    FROM (SELECT unnest(['sales', 'events', 'inventory']) AS tab)
    LEFT JOIN (sheet_reads JOIN sheet_header_check USING (read_id, tab)) USING (tab)
    GROUP BY tab
), accepted AS (
    SELECT tab, count(*) AS loaded FROM sheet_rows
    WHERE d IS NOT NULL OR tab = 'inventory'
    GROUP BY tab
)
SELECT tab, reads, refused_reads, coalesce(loaded, 0) AS accepted_rows,
       offered_rows - accepted_rows AS dropped_rows, last_read_at,
       (DATE '2026-01-20' - last_read_at::DATE)::INTEGER AS days_behind,
       CASE WHEN days_behind <= 1 THEN 'ok' WHEN days_behind = 2 THEN 'warning' ELSE 'error' END
           AS status
FROM tabs LEFT JOIN accepted USING (tab)
