-- The orders whose latest copy is a sale.
SELECT *, sale_ts::DATE AS sales_date
FROM assessed_order_copies
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, copy_id DESC) = 1
    AND reason IS NULL
