-- Each day's totals from the copies that came before it closed, and what later copies change.
WITH dated AS (
    SELECT c.*, sale_ts::DATE AS sales_date, delivery
    FROM assessed_order_copies c JOIN delivery_spans ON fetched_at >= opens AND fetched_at < closes
    WHERE order_id IS NOT NULL AND sale_ts IS NOT NULL
), reached AS (
    SELECT delivery, (max(sale_ts) - INTERVAL 45 MINUTE)::DATE AS open_from FROM dated GROUP BY ALL
), closings AS (
    SELECT sales_date, (SELECT min(delivery) FROM reached WHERE open_from > sales_date) AS closed_in
    FROM (SELECT DISTINCT sales_date FROM dated)
), in_time AS (
    SELECT * FROM dated JOIN closings USING (sales_date)
    WHERE closed_in IS NULL OR delivery <= closed_in
    QUALIFY row_number() OVER (PARTITION BY sales_date, order_id
                               ORDER BY fetched_at DESC, copy_id DESC) = 1 AND reason IS NULL
), booked AS (
    SELECT sales_date, city, count(*) AS order_count, total(tickets_sold) AS tickets_sold,
           money_total(revenue) AS revenue
    FROM in_time
    GROUP BY ALL
)
SELECT sales_date, city, closed_in, coalesce(b.order_count, 0) AS order_count,
       coalesce(b.tickets_sold, 0) AS tickets_sold, as_money(coalesce(b.revenue, 0)) AS revenue,
       coalesce(t.order_count, 0) - coalesce(b.order_count, 0) AS correction_orders,
       coalesce(t.tickets_sold, 0) - coalesce(b.tickets_sold, 0) AS correction_tickets,
       as_money(coalesce(t.revenue, 0) - coalesce(b.revenue, 0)) AS correction_revenue
FROM booked b
FULL JOIN stream_daily_city_totals t USING (sales_date, city)
JOIN closings USING (sales_date)
