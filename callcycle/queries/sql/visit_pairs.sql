-- A run is the events up to and including a check-out.
SELECT login, store_id, visit_date,
       row_number() OVER (PARTITION BY login, store_id, visit_date ORDER BY run)::INT AS pair_no,
       checkin_ts, checkout_ts, epoch(checkout_ts - checkin_ts) / 60 AS minutes
FROM (
    SELECT login, store_id, event_date AS visit_date, run,
           max(ts) FILTER (kind = 'CHECKIN') AS checkin_ts,
           max(ts) FILTER (kind = 'CHECKOUT') AS checkout_ts
    FROM (
        SELECT *, count(*) FILTER (kind = 'CHECKOUT') OVER (
                      PARTITION BY login, store_id, event_date ORDER BY ts, row_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
        FROM ingest_checkins
    )
    GROUP BY ALL
)
WHERE checkin_ts IS NOT NULL AND checkout_ts IS NOT NULL
