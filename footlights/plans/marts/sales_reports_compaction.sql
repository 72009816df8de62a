-- The current report lines as dashboards read them.
SELECT report_date, event_date, coalesce(event_id::VARCHAR, '') AS event_id, city, event_name,
       tickets_sold::BIGINT AS tickets_sold, as_money(revenue) AS revenue,
       as_money(refunds_amount) AS refunds_amount, as_money(net_revenue) AS net_revenue,
       currency, ingested_at
FROM current_reports
