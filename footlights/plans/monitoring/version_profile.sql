-- Versions and repeated keys of each versioned input.
WITH versions(table_name, row_key, version) AS (
    SELECT 'ticket_orders', json_array(order_id), fetched_at FROM ticket_orders
    UNION ALL
    SELECT 'order_changes', json_array(event_date, lower(city), event_id, order_id), fetched_at
    FROM order_changes
    UNION ALL
    SELECT 'sales_reports',
           json_array(report_date, event_date, event_id, lower(event_name), lower(city)), ingested_at
    FROM sales_reports
    UNION ALL
    SELECT unnest(['ticket_orders', 'order_changes', 'sales_reports']), NULL, NULL
), counted AS (
    SELECT *, count(row_key) OVER (PARTITION BY table_name, row_key) AS copies FROM versions
)
SELECT table_name, count(row_key) AS total_rows, count(DISTINCT row_key) AS distinct_keys,
       total_rows - distinct_keys AS duplicates,
       count(DISTINCT row_key) FILTER (copies > 1) AS repeated_keys,
       count(DISTINCT version) AS distinct_versions,
       min(version) AS min_version, max(version) AS max_version
FROM counted
GROUP BY table_name
