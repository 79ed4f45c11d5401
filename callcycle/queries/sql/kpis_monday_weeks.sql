SELECT * EXCLUDE (family, scope, org_level) RENAME (org_code AS rep_id)
FROM level_kpis
WHERE family = 'monday' AND org_level = 'N4'
