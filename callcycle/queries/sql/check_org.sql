WITH current_plan AS (
    SELECT * FROM ingest_route_plan JOIN report_months USING (month) WHERE NOT closed
)
SELECT 'no_position' AS finding, rep_id AS subject
FROM ingest_route_plan ANTI JOIN ingest_positions USING (rep_id)
UNION SELECT 'no_stores', rep_id
      FROM ingest_positions ANTI JOIN current_plan USING (rep_id) WHERE active
UNION SELECT 'no_chain', rep_id FROM resolve_org_chain WHERE n_chains <> 1
UNION SELECT 'no_login', rep_id FROM ingest_positions WHERE active AND login IS NULL
UNION SELECT 'wrong_supervisor', rep_id
      FROM resolve_org_chain JOIN current_plan USING (rep_id)
      WHERE NOT starts_with(folded(n3_name), folded(supervisor))
UNION SELECT 'shared_login', login FROM ingest_positions GROUP BY login HAVING count(login) > 1
UNION SELECT 'unknown_login', login FROM ingest_checkins ANTI JOIN ingest_positions USING (login)
