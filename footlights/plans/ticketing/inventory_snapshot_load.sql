-- The stock of each known event at each fetch, from the most trusted kind of map with seats.
WITH answers AS (
    SELECT * FROM seat_map_summary
    QUALIFY response_id = max(response_id) OVER (PARTITION BY event_id, fetched_at, resource, show_id)
), best AS (
    SELECT event_id, fetched_at, total(seats_total) AS seats, total(seats_left) AS free
    FROM answers
    GROUP BY event_id, fetched_at, resource
    QUALIFY row_number() OVER (PARTITION BY event_id, fetched_at ORDER BY seats = 0, list_position(
        ['event_seats', 'show_seats', 'partner_event_seats', 'partner_show_seats'], resource)) = 1
)
SELECT event_id, fetched_at AS snapshot_ts, event_name, city,
       nullif(seats, 0) AS tickets_total, nullif(free, 0) AS tickets_left,
       md5(event_id || '::' || strftime(fetched_at, '%Y-%m-%d %H:%M:%S')) AS dedup_key
FROM best JOIN events_dimension_load USING (event_id)
