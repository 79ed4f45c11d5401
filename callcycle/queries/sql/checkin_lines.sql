-- Live check-in lines, typed; copy_no numbers the repeats of a raw line.
SELECT *,
       CASE WHEN ts IS NULL OR login IS NULL OR store_id IS NULL OR kind IS NULL
            THEN 'missing_required'
            WHEN kind NOT IN ('CHECKIN', 'CHECKOUT') THEN 'unknown_value' END AS fault
FROM (
    SELECT row_id, source_file, as_time(event_time) AS ts, as_text(c.login) AS login,
           as_cased_text(c.user_name) AS user_name, as_code(store_code) AS store_id,
           as_text(c.store_name) AS store_name, as_text(c.city) AS city,
           as_text(c.state_code) AS state_code, as_text(event_kind) AS kind,
           row_number() OVER (
               PARTITION BY c.login, c.user_name, event_time, store_code, c.store_name,
                            store_address, c.city, c.state_code, event_kind, event_note,
                            latitude, longitude
               ORDER BY row_id) AS copy_no
    FROM checkin_log c
    WHERE is_live(source_file)
)
