-- Orders, tickets and revenue per local day and city.
SELECT sales_date, city, count(*) AS order_count,
       total(tickets_sold) AS tickets_sold, money_total(revenue) AS revenue
FROM current_sales
GROUP BY ALL
