-- The rows of each working table that outlive, and that do not outlive, its lifetime.
WITH lifetimes(table_name, days) AS (
    VALUES ('order_changes', 30), ('ad_stats', 30), ('sheet_raw', 30), ('sheet_staging', 7)
), loads(table_name, loaded_at) AS (
    SELECT 'order_changes', fetched_at FROM order_changes
    UNION ALL SELECT 'ad_stats', fetched_at FROM ad_stats
    UNION ALL SELECT unnest(['sheet_raw', 'sheet_staging']), read_at FROM sheet_reads
), aged AS (
    SELECT *, loaded_at + to_days(days) > TIMESTAMP '2026-01-20 18:00:00' AS kept
    FROM lifetimes LEFT JOIN loads USING (table_name)
)
SELECT table_name, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS deleted_rows,
       min(loaded_at) FILTER (kept) AS oldest_kept
FROM aged
GROUP BY table_name
