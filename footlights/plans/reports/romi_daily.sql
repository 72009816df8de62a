-- Sales against spend by day and all five tags.
WITH sold AS (
    SELECT sales_date AS d, utm_group AS utm_source, utm_medium, utm_campaign, utm_content, utm_term,
           money_total(revenue) AS revenue, total(tickets_sold) AS tickets_sold
    FROM sales_utm_daily_fact
    GROUP BY 1, 2, 3, 4, 5, 6
), spent AS (
    SELECT d, if(utm_source = '', 'unknown', utm_source) AS utm_source,
           utm_medium, utm_campaign, utm_content, utm_term, money_total(spend) AS spend
    FROM marketing_costs_daily
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *, ratio(revenue, spend) AS roas, as_money(revenue - spend) AS profit
FROM sold FULL JOIN spent USING (d, utm_source, utm_medium, utm_campaign, utm_content, utm_term)
