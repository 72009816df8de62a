-- The total, each day and the top 20 cities under each of the dashboard's saved selections.
WITH recent AS (
    SELECT * FROM bi_sales_daily WHERE d BETWEEN DATE '2025-12-21' AND DATE '2026-01-20'
), selected AS (
    SELECT 'default' AS selection, * FROM recent
    UNION ALL
    SELECT 'events', * FROM bi_sales_daily
    WHERE d BETWEEN DATE '2025-11-01' AND DATE '2025-12-31' AND event_id IN (7001, 7003, 7005)
    UNION ALL
    SELECT 'cities', * FROM recent
    WHERE city IN (SELECT city FROM recent GROUP BY city ORDER BY sum(revenue) DESC, city LIMIT 3)
), widgets AS (
    SELECT selection, 'total' AS widget, '' AS label, CAST(NULL AS INTEGER) AS rank_no,
           total(tickets_sold) AS tickets_sold, money_total(revenue) AS revenue
    FROM (VALUES ('default'), ('events'), ('cities')) saved(selection)
    LEFT JOIN selected USING (selection)
    GROUP BY selection
    UNION ALL
    SELECT selection, 'day', CAST(d AS VARCHAR), NULL, total(tickets_sold), money_total(revenue)
    FROM selected
    GROUP BY selection, d
    UNION ALL
    SELECT selection, 'top_city', city,
           CAST(row_number() OVER (PARTITION BY selection ORDER BY sum(revenue) DESC, city)
                AS INTEGER) AS rank_no,
           total(tickets_sold), money_total(revenue)
    FROM selected
    GROUP BY selection, city
    QUALIFY rank_no <= 20
)
SELECT *, ratio(revenue, tickets_sold) AS avg_ticket FROM widgets
