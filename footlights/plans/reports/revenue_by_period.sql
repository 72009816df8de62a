-- Each city's sales by week, month and quarter.
SELECT grain, date_trunc(grain, d)::DATE AS period_start, city, total(tickets_sold) AS tickets_sold,
       money_total(revenue) AS revenue, ratio(sum(revenue), sum(tickets_sold)) AS avg_ticket,
       money_total(if(isodow(d) >= 6, revenue, 0)) AS weekend_revenue
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM bi_sales_daily)
GROUP BY 1, 2, 3
