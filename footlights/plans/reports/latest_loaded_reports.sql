-- The ten most recently loaded report lines.
SELECT row_number() OVER (ORDER BY ingested_at DESC, row_id DESC)::INTEGER AS rank_no,
       row_id, ingested_at, report_date, event_date, event_name, city,
       tickets_sold::BIGINT AS tickets_sold, as_money(revenue) AS revenue
FROM current_reports
QUALIFY rank_no <= 10
