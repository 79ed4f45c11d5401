SELECT * EXCLUDE (n3_name),
       row_number() OVER (PARTITION BY view_level, view_code, month
                          ORDER BY n3_name NULLS LAST, rep_name NULLS LAST, rep_id) AS list_no
FROM (
    SELECT view_level, view_code, month, rep_id, n3_id, n3_name,
           if(closed, plan_name, n4_name) AS rep_name,
           array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(rep_name, ' ')], ' ')
               AS display_name,
           EXISTS (SELECT 1 FROM ingest_checkins e WHERE e.login = r.login AND e.month = p.month)
               AS uses_app,
           n_stores
    FROM (
        SELECT month, rep_id, count(*) AS n_stores, first(rep_name ORDER BY row_id) AS plan_name
        FROM ingest_route_plan GROUP BY ALL
    ) p
    JOIN report_months USING (month)
    JOIN ingest_positions r USING (rep_id)
    JOIN resolve_org_chain USING (rep_id)
    JOIN view_members USING (n3_id)
)
