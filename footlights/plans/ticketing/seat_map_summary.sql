-- Total and free seats per seat map. A node's route from the root orders the visits.
WITH RECURSIVE maps AS (
    SELECT * FROM api_responses
    WHERE http_status = 200
      AND resource IN ('event_seats', 'show_seats', 'partner_event_seats', 'partner_show_seats')
), visits(response_id, route, node) AS (
    SELECT response_id, []::BIGINT[], TRY_CAST(body AS JSON) FROM maps
    UNION ALL
    SELECT response_id, list_append(route, generate_subscripts(below, 1)), unnest(below)
    FROM (SELECT response_id, route, list_concat(
              json_extract(node, '$[*]'), json_extract(node, '$.zones[*]'),
              json_extract(node, '$.seats[*]'), json_extract(node, '$.seats.*'),
              json_extract(node, '$.offers.*'), [json_extract(node, '$.data')]) AS below
          FROM visits
          WHERE json_type(node) IN ('ARRAY', 'OBJECT'))
), seats AS (
    SELECT response_id,
           json_text(either(json_extract(node, '$.seat_id'), json_extract(node, '$.id'))) AS seat,
           list_has_any(json_extract(node, ['$.available', '$.admission', '$.is_free'])::VARCHAR[],
                        ['true', '1', '1.0', '"1"', '"true"', '"True"']) AS is_free
    FROM visits
    WHERE list_has_any(json_keys(node), ['seat_id', 'available', 'admission'])
    QUALIFY seat = '' OR row_number() OVER (PARTITION BY response_id, seat ORDER BY route) = 1
)
SELECT response_id, resource, event_id, show_id, fetched_at,
       count(seat) AS seats_total, count(seat) FILTER (is_free) AS seats_left
FROM maps LEFT JOIN seats USING (response_id)
GROUP BY ALL
