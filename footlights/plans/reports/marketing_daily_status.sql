-- Each day's reported net revenue against all ad spend.
WITH sold AS (
    SELECT event_date AS d, money_total(net_revenue) AS net_revenue FROM current_reports GROUP BY 1
), spent AS (
    SELECT d, money_total(spend) AS spend_total FROM ad_days GROUP BY d
)
SELECT *, CASE WHEN spend_total > 0 THEN ratio(net_revenue * 100, spend_total * 100) END AS romi,
       CASE WHEN romi > 1.5 THEN 'green' WHEN romi >= 1 THEN 'yellow' ELSE 'red' END AS romi_status
FROM sold LEFT JOIN spent USING (d)
