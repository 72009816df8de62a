-- Each event's total and free places per day, from the day's first response for each show.
WITH firsts AS (
    SELECT fetched_at::DATE AS d, event_id, TRY_CAST(body AS JSON) AS page
    FROM api_responses
    WHERE resource = 'show_capacity' AND http_status = 200 AND json_valid(body)
      AND event_id IS NOT NULL AND show_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d, event_id, show_id ORDER BY fetched_at, response_id) = 1
), listed AS (
    SELECT d, event_id,
           if(json_type(page, '$.data') IN ('ARRAY', 'OBJECT'), json_extract(page, '$.data'), page)
               AS holder
    FROM firsts
), seats AS (
    SELECT d, event_id,
           unnest(list_concat([NULL], json_extract(holder, '$[*]'), json_extract(holder, '$.*'))) AS seat
    FROM listed
)
SELECT d, event_id,
       total(json_integer(json_extract(seat, '$.max_quantity'))) AS tickets_total,
       total(json_integer(json_extract(seat, '$.free_quantity'))) AS tickets_left
FROM seats
GROUP BY ALL
