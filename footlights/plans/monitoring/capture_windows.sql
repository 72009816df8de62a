-- The window that each poller should ask for next.
SELECT 'order_changes' AS source, max(fetched_at) AS captured_until,
       greatest(captured_until - INTERVAL 90 MINUTE, TIMESTAMP '2026-01-17 17:15:00') AS window_start,
       TIMESTAMP '2026-01-20 17:15:00' AS window_end
FROM order_changes
UNION ALL
SELECT 'ad_stats', max(fetched_at), greatest(max(fetched_at)::DATE - 2, DATE '2026-01-16'),
       DATE '2026-01-19'
FROM ad_stats
