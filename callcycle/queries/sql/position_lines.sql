-- Live positions, typed, each with the row that is kept for its code.
SELECT *, CASE WHEN rep_id IS NULL THEN 'missing_required' END AS fault,
       min(row_id) FILTER (rep_id IS NOT NULL) OVER (PARTITION BY rep_id) AS kept_row_id
FROM (
    SELECT row_id, source_file, as_code(rep_code) AS rep_id, as_text(login) AS login,
           as_cased_text(app_name) AS app_name, closed_on
    FROM rep_positions
    WHERE is_live(source_file)
)
