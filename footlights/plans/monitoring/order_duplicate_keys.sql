-- The sales that were fetched more than once.
SELECT md5(concat_ws('::', order_id, event_id, strftime(sale_ts, '%Y-%m-%d %H:%M:%S'),
                     if(revenue = 0, '', revenue::VARCHAR))) AS dedup_key,
       order_id, count(*) - 1 AS duplicate_count
FROM assessed_order_copies
WHERE reason IS NULL
GROUP BY ALL
HAVING count(*) > 1
