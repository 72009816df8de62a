-- Per change: the first delivery with a row ahead of the mark, those rows, and the number behind it.
WITH marks AS (
    SELECT *, (SELECT date_trunc('millisecond', max(updated_at)) - INTERVAL 45 MINUTE
               FROM order_changes WHERE fetched_at < opens) AS mark
    FROM delivery_spans
), judged AS (
    SELECT order_id, updated_at, change_id, delivery, coalesce(updated_at <= mark, false) AS is_late,
           min(delivery) FILTER (NOT coalesce(updated_at <= mark, false))
               OVER (PARTITION BY order_id, updated_at) AS accepted_in
    FROM order_changes JOIN marks ON fetched_at >= opens AND fetched_at < closes
)
SELECT order_id, updated_at, accepted_in,
       list(change_id) FILTER (delivery = accepted_in) AS change_ids,
       count(*) FILTER (is_late) AS late_rows
FROM judged
GROUP BY ALL
