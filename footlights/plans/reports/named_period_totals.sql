-- Paid orders in each of the default periods.
WITH periods(period, date_from, date_to) AS (
    VALUES ('today', DATE '2026-01-20', DATE '2026-01-20'),
           ('yesterday', DATE '2026-01-19', DATE '2026-01-19'),
           ('last_7_days', DATE '2026-01-14', DATE '2026-01-20'),
           ('last_30_days', DATE '2025-12-22', DATE '2026-01-20'),
           ('this_month', DATE '2026-01-01', DATE '2026-01-20'),
           ('last_month', DATE '2025-12-01', DATE '2025-12-31'),
           ('2025-11', DATE '2025-11-01', DATE '2025-11-30'),
           ('2025-12-31', DATE '2025-12-31', DATE '2025-12-31')
)
SELECT period, date_from, date_to, count(order_id) AS order_count,
       total(coalesce(tickets_sold, 0)) AS tickets_sold, money_total(coalesce(revenue, 0)) AS revenue
FROM periods LEFT JOIN current_sales ON sales_date BETWEEN date_from AND date_to
GROUP BY ALL
