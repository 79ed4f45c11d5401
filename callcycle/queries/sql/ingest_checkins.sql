SELECT row_id, source_file, strftime(ts, '%Y-%m') AS month, ts::DATE AS event_date, ts, login,
       user_name, store_id, store_name, city, state_code, kind
FROM checkin_lines
WHERE copy_no = 1 AND fault IS NULL AND login <> 'TESTERTM'
