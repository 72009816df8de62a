-- The control totals after a night's loads.
WITH covered(measure, d, amount, romi) AS (
    SELECT unnest(['sales_yesterday', 'ads_yesterday', 'sales_7d', 'marketing_7d', 'plan_30d',
                   'fact_30d']), NULL, NULL, NULL
    UNION ALL
    SELECT 'sales_yesterday', d, revenue, NULL FROM bi_sales_daily WHERE d = DATE '2026-01-19'
    UNION ALL
    SELECT 'ads_yesterday', d, spend, NULL FROM bi_ads_daily WHERE d = DATE '2026-01-19'
    UNION ALL
    SELECT 'sales_7d', event_date, net_revenue, NULL
    FROM current_reports WHERE event_date >= DATE '2026-01-13'
    UNION ALL
    SELECT 'marketing_7d', d, spend_total, romi
    FROM marketing_daily_status WHERE d >= DATE '2026-01-13'
    UNION ALL
    SELECT unnest(['plan_30d', 'fact_30d']), sales_date, unnest([plan_revenue, fact_revenue]), NULL
    FROM plan_vs_fact WHERE sales_date >= DATE '2025-12-21'
)
SELECT measure, count(d) AS row_count, money_total(amount) AS amount,
       min(d) AS min_date, max(d) AS max_date, avg(romi) AS avg_romi
FROM covered
GROUP BY measure
