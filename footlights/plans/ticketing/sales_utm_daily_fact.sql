-- Sales per day, event, city and ad tags.
SELECT sales_date, event_id, city, utm_source, utm_medium, utm_campaign, utm_content, utm_term,
       if(utm_source = '', 'unknown', utm_source) AS utm_group,
       total(tickets_sold) AS tickets_sold, money_total(revenue) AS revenue
FROM current_sales
GROUP BY ALL
