WITH visited AS (
    SELECT DISTINCT month, owner_rep_id AS rep_id, store_id, visit_date,
           list_min([d FOR d IN generate_series(visit_date + 1, visit_date + 7, INTERVAL 1 DAY)
                     IF isodow(d) < 6 AND d <> DATE '2026-09-07']) AS deadline
    FROM fact_visit
    WHERE counted AND tracked
)
SELECT month, rep_id, count(*) AS visit_days,
       count(*) FILTER (EXISTS (SELECT 1 FROM fact_order o
                                WHERE o.store_id = v.store_id AND valid
                                  AND issue_date BETWEEN visit_date AND deadline)) AS converted_days,
       100 * converted_days / visit_days AS pct_conversion
FROM visited v
GROUP BY month, rep_id
