-- Sales against social ad spend per day and city.
SELECT d, city, revenue, tickets_sold, impressions, clicks, spend,
       coalesce(ratio(revenue, spend), 0) AS roas, cpc, ratio(spend, tickets_sold) AS cpt,
       as_money(revenue - spend) AS profit, 100 * ratio(revenue - spend, revenue) AS profit_margin_pct,
       100 * ratio(tickets_sold, clicks) AS conversion_pct,
       coalesce(s.loaded_at, a.loaded_at) AS loaded_at
FROM city_sales s FULL JOIN bi_ads_daily a USING (d, city)
