-- Sales per day, event and city.
SELECT sales_date, event_id, city,
       total(tickets_sold) AS tickets_sold, money_total(revenue) AS revenue
FROM current_sales
GROUP BY ALL
