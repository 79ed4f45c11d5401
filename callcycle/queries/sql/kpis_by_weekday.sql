SELECT month, scope::INT AS weekday_no, org_code AS n2_id,
       * EXCLUDE (family, month, scope, start_date, org_level, org_code)
FROM level_kpis
WHERE family = 'weekday' AND org_level = 'N2'
