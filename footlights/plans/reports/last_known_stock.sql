-- Each event's latest known stock figures; arg_max passes over nulls.
SELECT event_id, city, arg_max(tickets_total, snapshot_ts) AS tickets_total,
       arg_max(tickets_left, snapshot_ts) AS tickets_left, max(snapshot_ts) AS snapshot_ts
FROM inventory_snapshot_load
GROUP BY event_id, city
