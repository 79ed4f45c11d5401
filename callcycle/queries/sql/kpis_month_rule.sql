SELECT * EXCLUDE (org_level) RENAME (org_code AS rep_id) FROM org_rollup WHERE org_level = 'N4'
