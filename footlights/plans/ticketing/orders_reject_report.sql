-- The order copies that cannot become a sale.
SELECT DISTINCT copy_id, order_id, reason
FROM assessed_order_copies
WHERE reason IS NOT NULL
