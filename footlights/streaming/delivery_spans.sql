-- The default schedule of the stream replays: each delivery has the rows fetched in [opens, closes).
SELECT (row_number() OVER (ORDER BY opens))::INTEGER AS delivery, opens,
       lead(opens, 1, 'infinity'::TIMESTAMP) OVER (ORDER BY opens) AS closes
FROM unnest(['-infinity', '2025-11-15 18:00', '2025-12-20 18:00', '2026-01-10 18:00',
             '2026-01-16 18:00', '2026-01-19 18:00']::TIMESTAMP[]) AS moments(opens)
