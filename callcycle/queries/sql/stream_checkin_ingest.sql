SELECT event_date, count(*) FILTER (kind = 'CHECKIN') AS n_checkins,
       count(*) FILTER (kind = 'CHECKOUT') AS n_checkouts, count(DISTINCT login) AS n_logins,
       count(DISTINCT store_id) AS n_stores, max(ts) AS last_event
FROM ingest_checkins
GROUP BY event_date
