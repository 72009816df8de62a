-- Planned against actual sales.
WITH facts AS (
    SELECT sales_date, event_id::VARCHAR AS event_id, city,
           tickets_sold AS fact_tickets, revenue AS fact_revenue
    FROM sales_daily_fact
)
SELECT sales_date, event_id, city, plan_tickets, plan_revenue, fact_tickets, fact_revenue,
       coalesce(fact_tickets, 0) - coalesce(plan_tickets, 0) AS diff_tickets,
       as_money(coalesce(fact_revenue, 0) - coalesce(plan_revenue, 0)) AS diff_revenue,
       ratio(fact_tickets - plan_tickets, plan_tickets) AS diff_tickets_pct,
       ratio(fact_revenue - plan_revenue, plan_revenue) AS diff_revenue_pct
FROM plan_load FULL JOIN facts USING (sales_date, event_id, city)
