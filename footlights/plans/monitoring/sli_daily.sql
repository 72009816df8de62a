-- Freshness, completeness and latency of both marts for the last three days.
WITH expected AS (
    SELECT DATE '2026-01-20' - back::INTEGER AS d, unnest(['sales', 'ads']) AS mart
    FROM range(3) days(back)
), staged(mart, d, staging_rows, first_load, last_load) AS (
    SELECT 'sales', event_date, count(*), min(loaded_at), max(loaded_at)
    FROM order_cdc_ingest GROUP BY event_date
    UNION ALL
    SELECT 'ads', stat_date, count(*), min(loaded_at), max(loaded_at)
    FROM ads_cdc_ingest GROUP BY stat_date
), served(mart, d, mart_rows) AS (
    SELECT 'sales', event_date, count(*) FROM stream_sales_mart GROUP BY event_date
    UNION ALL
    SELECT 'ads', d, count(*) FROM bi_ads_daily GROUP BY d
)
SELECT d, mart, unnest(['freshness_hours', 'completeness_ratio', 'latency_hours']) AS metric,
       unnest([
           if(mart_rows IS NULL, 24,
              greatest(epoch(TIMESTAMP '2026-01-20 18:00:00' - last_load) / 3600, 0)),
           if(staging_rows IS NULL, 1, least(coalesce(mart_rows, 0) / staging_rows, 1)),
           greatest(epoch(first_load - d::TIMESTAMP) / 3600, 0)]) AS value
FROM expected LEFT JOIN staged USING (mart, d) LEFT JOIN served USING (mart, d)
