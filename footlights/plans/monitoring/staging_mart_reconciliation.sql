-- Current report lines against the partly stale sales mart, per business day.
WITH sides AS (
    SELECT event_date, tickets_sold AS staged_tickets, revenue, refunds_amount FROM current_reports
    UNION ALL BY NAME
    SELECT event_date, tickets_sold, revenue_minor, refunds_minor FROM sales_mart_rebuild
)
SELECT event_date,
       total(coalesce(staged_tickets, 0)) AS staging_tickets,
       total(coalesce(tickets_sold, 0)) AS mart_tickets,
       money_total(coalesce(revenue, 0)) AS staging_revenue,
       money_total(coalesce(revenue_minor, 0) * 0.01) AS mart_revenue,
       money_total(coalesce(refunds_amount, 0)) AS staging_refunds,
       money_total(coalesce(refunds_minor, 0) * 0.01) AS mart_refunds,
       staging_tickets = mart_tickets AND staging_revenue = mart_revenue
           AND staging_refunds = mart_refunds AS matches
FROM sides
GROUP BY event_date
