-- The latest spreadsheet figures per day, event and city.
SELECT * EXCLUDE (read_at) FROM latest_sheet_sales
