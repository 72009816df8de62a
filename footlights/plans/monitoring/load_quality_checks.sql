-- The implausible rows of each loaded table, by check.
WITH sales(dataset, d, tickets_sold, revenue) AS (
    SELECT unnest(['daily_sales', 'sheet_sales']), NULL, NULL, NULL
    UNION ALL SELECT 'daily_sales', sales_date, tickets_sold, revenue FROM sales_daily_fact
    UNION ALL SELECT 'sheet_sales', sale_date, tickets_sold, revenue FROM sheet_sales_upsert
), stock(dataset, city, seats, free) AS (
    SELECT unnest(['inventory', 'sheet_inventory']), NULL, NULL, NULL
    UNION ALL
    SELECT 'sheet_inventory', city, tickets_total, tickets_left FROM sheet_inventory_upsert
    UNION ALL
    SELECT 'inventory', city, tickets_total, tickets_left FROM inventory_snapshot_load
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY event_id)
), counted(dataset, checked_rows, faults) AS (
    SELECT dataset, count(d), MAP {
        'zero_tickets': count(*) FILTER (tickets_sold = 0),
        'zero_revenue': count(*) FILTER (revenue = 0),
        'negative_revenue': count(*) FILTER (revenue < 0),
        'high_tickets': count(*) FILTER (tickets_sold > 10000),
        'high_revenue': count(*) FILTER (revenue > 1000000),
        'future_dates': count(*) FILTER (d > DATE '2026-01-20')}
    FROM sales GROUP BY dataset
    UNION ALL
    SELECT dataset, count(city), MAP {
        'negative_stock': count(*) FILTER (least(seats, free) < 0),
        'more_left_than_total': count(*) FILTER (free > seats)}
    FROM stock GROUP BY dataset
    UNION ALL
    SELECT 'events', count(*), MAP {
        'empty_event_name': count(*) FILTER (event_name = ''),
        'empty_city': count(*) FILTER (city = ''),
        'no_start_date': count(*) - count(start_date)}
    FROM events_dimension_load
    UNION ALL
    SELECT 'sheet_sales', count(*), MAP {'high_refunds': count(*) FILTER (refunds > revenue)}
    FROM sheet_sales_upsert
    UNION ALL
    SELECT 'sheet_events', count(*), MAP {'empty_event_name': count(*) FILTER (event_name = '')}
    FROM sheet_events_upsert
)
SELECT dataset, unnest(map_keys(faults)) AS check_name, checked_rows,
       unnest(map_values(faults)) AS faulty_rows, unnest(map_values(faults)) = 0 AS passed
FROM counted
