SELECT view_level, view_code,
       row_number() OVER (PARTITION BY view_level, view_code
                          ORDER BY planned_date, rep_id, store_name, store_id)::INT AS list_no,
       store_id, store_name, rep_id, planned_date,
       count(*) OVER (PARTITION BY view_level, view_code) AS n_matches
FROM view_stores
WHERE NOT closed AND tracked AND contains(folded(store_name), 'EMPORIO')
QUALIFY list_no <= 25
