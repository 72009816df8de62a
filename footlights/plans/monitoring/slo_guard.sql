-- The indicators of today and yesterday that miss their objective.
WITH objectives(mart, metric, for_today, for_yesterday) AS (
    VALUES ('sales', 'freshness_hours', 2, 12), ('ads', 'freshness_hours', 3, 15),
           ('sales', 'completeness_ratio', 0.95, 0.90), ('ads', 'completeness_ratio', 0.90, 0.85),
           ('sales', 'latency_hours', 4, 8), ('ads', 'latency_hours', 6, 12)
), compared AS (
    SELECT *, if(d = DATE '2026-01-20', for_today, for_yesterday) AS bound,
           metric = 'completeness_ratio' AS is_floor
    FROM sli_daily JOIN objectives USING (mart, metric)
    WHERE d >= DATE '2026-01-19'
)
SELECT d, mart, metric, value, bound::DOUBLE AS threshold,
       if(if(is_floor, value < 0.8 * bound, value > 2 * bound), 'critical', 'warning') AS severity,
       'SLO_VIOLATION' AS code
FROM compared
WHERE if(is_floor, value < bound, value > bound)
