SELECT view_level, view_code, month, store_id,
       row_number() OVER (PARTITION BY view_level, view_code, month
                          ORDER BY planned_date, rep_id, store_name NULLS LAST, store_id) AS list_no,
       concat_ws(';', store_id,
                 if(regexp_matches(guarded, '[;"]'), '"' || replace(guarded, '"', '""') || '"', guarded),
                 rep_id, strftime(planned_date, '%d/%m/%Y'), situation,
                 replace(round(month_value, 2)::DECIMAL(28,2)::VARCHAR, '.', ',')) AS csv_line
FROM (
    SELECT *, if(store_name[1] IN ('=', '+', '-', '@'), '''', '') || coalesce(store_name, '')
                  AS guarded
    FROM view_stores
)
JOIN store_situation USING (month, store_id, rep_id, planned_date)
