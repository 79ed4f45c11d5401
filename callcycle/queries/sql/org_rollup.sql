SELECT * EXCLUDE (family, scope, start_date, end_date) FROM level_kpis WHERE family = 'to_date'
