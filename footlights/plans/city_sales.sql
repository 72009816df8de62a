-- Net sales per day and canonical city.
SELECT d, city, money_total(revenue) AS revenue, total(tickets_sold) AS tickets_sold,
       max(loaded_at) AS loaded_at
FROM bi_sales_daily
GROUP BY d, city
