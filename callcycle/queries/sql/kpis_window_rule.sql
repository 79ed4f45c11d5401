SELECT * EXCLUDE (family, org_level) RENAME (org_code AS n3_id)
FROM level_kpis
WHERE family = 'window' AND org_level = 'N3'
