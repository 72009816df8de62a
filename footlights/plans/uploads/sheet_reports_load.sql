-- The last week's spreadsheet sales as report lines.
SELECT sale_date AS report_date, sale_date AS event_date, event_id, city, event_name, tickets_sold,
       revenue, refunds AS refunds_amount, as_money(revenue - refunds) AS net_revenue,
       coalesce(nullif(currency, ''), 'RUB') AS currency, read_at AS ingested_at
FROM latest_sheet_sales
WHERE sale_date BETWEEN DATE '2026-01-13' AND DATE '2026-01-20'
