-- Yesterday's rows and total in both live marts, and what is wrong with them.
WITH yesterday(mart, row_count, amount) AS (
    SELECT 'sales', count(*), money_total(net_minor * 0.01)
    FROM stream_sales_mart WHERE event_date = DATE '2026-01-19'
    UNION ALL
    SELECT 'ads', count(*), money_total(spend) FROM bi_ads_daily WHERE d = DATE '2026-01-19'
)
SELECT mart, DATE '2026-01-19' AS d, row_count, amount,
       CASE WHEN row_count = 0 THEN 'empty' WHEN amount < 0 THEN 'negative' END AS problem
FROM yesterday
