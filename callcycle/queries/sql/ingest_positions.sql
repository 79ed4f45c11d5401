SELECT rep_id, login, app_name, closed_on, closed_on IS NULL AS active
FROM position_lines
WHERE row_id = kept_row_id
