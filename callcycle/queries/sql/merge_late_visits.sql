WITH withdrawn AS (
    SELECT * FROM (
        SELECT row_id, split_part(source_file, '/', 1) AS branch, as_time(event_time) AS ts,
               strftime(ts, '%Y-%m') AS month, as_text(login) AS login,
               as_code(store_code) AS store_id, as_text(event_kind) AS kind
        FROM (
            SELECT * EXCLUDE (row_id, source_file), min(row_id) AS row_id,
                   arg_min(source_file, row_id) AS source_file
            FROM checkin_log WHERE NOT is_live(source_file) GROUP BY ALL
        )
    )
    WHERE ts IS NOT NULL AND store_id IS NOT NULL AND login <> 'TESTERTM'
      AND kind IN ('CHECKIN', 'CHECKOUT')
), old_events AS (
    SELECT * FROM withdrawn
    UNION ALL BY NAME
    SELECT * FROM (SELECT *, split_part(source_file, '/', 1) AS branch FROM ingest_checkins)
    ANTI JOIN withdrawn USING (branch, month)
), old AS (
    SELECT login, store_id, ts::DATE AS visit_date, count(*) AS events, max(stay) AS minutes
    FROM (
        SELECT *, CASE WHEN kind = 'CHECKIN' AND lead(kind) OVER visit = 'CHECKOUT'
                       THEN epoch(lead(ts) OVER visit - ts) / 60 END AS stay
        FROM old_events
        WINDOW visit AS (PARTITION BY login, store_id, ts::DATE ORDER BY ts, row_id)
    )
    GROUP BY ALL
)
SELECT login, store_id, visit_date,
       CASE WHEN events IS NULL THEN 'inserted' WHEN n_checkins IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       coalesce(events, 0) AS old_events, coalesce(n_checkins + n_checkouts, 0) AS new_events,
       o.minutes AS old_minutes, n.minutes AS new_minutes
FROM old o
FULL JOIN store_visits n USING (login, store_id, visit_date)
WHERE old_events <> new_events OR old_minutes IS DISTINCT FROM new_minutes
