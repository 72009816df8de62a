-- Refused and broken responses per resource.
SELECT resource,
       count(*) AS responses,
       count(*) FILTER (http_status <> 200) AS refused,
       count(*) FILTER (http_status IN (403, 404)) AS unavailable,
       count(*) FILTER (http_status = 200 AND json_valid(body) IS NOT TRUE) AS broken,
       max(fetched_at) FILTER (http_status = 200) AS last_answered_at
FROM api_responses
GROUP BY resource
