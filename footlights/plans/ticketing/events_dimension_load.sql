-- Each event's latest live copy.
WITH latest AS (
    SELECT *, list_concat(list_transform(shows, lambda s: s.id), sessions) AS ids
    FROM event_catalog
    WHERE event_id IS NOT NULL AND deleted_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, copy_id DESC) = 1
)
SELECT event_id, trimmed(name) AS event_name, folded(city) AS city,
       time_text(coalesce(nullif(start_date, ''), start_at))::DATE AS start_date,
       time_text(coalesce(nullif(finish_date, ''), end_date))::DATE AS end_date,
       coalesce(array_to_string(list_filter(
           ids, lambda id, place: id IS NOT NULL AND list_position(ids, id) = place), ','), '')
           AS show_ids
FROM latest
