SELECT * EXCLUDE (fault, kept_row_id) FROM plan_lines WHERE row_id = kept_row_id
