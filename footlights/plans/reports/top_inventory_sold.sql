-- The 20 events that have sold the most according to the spreadsheets.
SELECT row_number() OVER (ORDER BY tickets_sold DESC, event_id, city)::INTEGER AS rank_no, *
FROM sheet_inventory_upsert
QUALIFY rank_no <= 20
