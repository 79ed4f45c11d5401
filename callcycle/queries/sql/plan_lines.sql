-- Live plan rows, typed, each with the row that is kept for its month and store.
SELECT *, min(row_id) FILTER (fault IS NULL) OVER (PARTITION BY month, store_id) AS kept_row_id
FROM (
    SELECT *, CASE WHEN store_id IS NULL OR planned_date IS NULL OR rep_id IS NULL
                        OR rep_name IS NULL OR supervisor IS NULL
                   THEN 'missing_required' END AS fault
    FROM (
        SELECT strftime(planned_date, '%Y-%m') AS month, as_code(store_code) AS store_id, row_id,
               source_file, as_code(rep_code) AS rep_id, as_text(rep_name) AS rep_name,
               as_cased_text(supervisor) AS supervisor, as_text(store_name) AS store_name,
               as_text(channel) AS channel, planned_date, as_text(city) AS city,
               as_number(sales_prev) AS sales_prev, as_number(sales_curr) AS sales_curr,
               as_number(frequency_prev) AS frequency_prev,
               as_number(frequency_curr) AS frequency_curr,
               as_number(volume_prev) AS volume_prev, as_number(volume_curr) AS volume_curr
        FROM route_plan
        WHERE is_live(source_file)
    )
)
