SELECT v.*, coalesce(n_pairs, 0) AS n_pairs, minutes,
       isodow(visit_date) < 6 AND visit_date <> DATE '2026-09-07' AS counted
FROM (
    SELECT login, store_id, event_date AS visit_date, month,
           first(user_name ORDER BY user_name IS NULL, ts, row_id) AS user_name,
           min(ts) AS first_event, max(ts) AS last_event,
           min(ts) FILTER (kind = 'CHECKIN') AS first_checkin,
           max(ts) FILTER (kind = 'CHECKOUT') AS last_checkout,
           count(*) FILTER (kind = 'CHECKIN') AS n_checkins,
           count(*) FILTER (kind = 'CHECKOUT') AS n_checkouts
    FROM ingest_checkins
    GROUP BY login, store_id, event_date, month
) v
LEFT JOIN (
    SELECT login, store_id, visit_date, count(*) AS n_pairs, max(minutes) AS minutes
    FROM visit_pairs GROUP BY ALL
) USING (login, store_id, visit_date)
