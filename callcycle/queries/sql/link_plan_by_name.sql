SELECT month, store_id, rep_name,
       CASE count(c.rep_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'linked' ELSE 'ambiguous' END
           AS verdict,
       if(verdict = 'linked', max(c.rep_id), NULL) AS linked_rep_id,
       if(verdict = 'linked', max(c.n3_id), NULL) AS n3_id, linked_rep_id = p.rep_id AS agrees
FROM ingest_route_plan p
LEFT JOIN resolve_org_chain c ON c.n4_name = p.rep_name
GROUP BY month, store_id, rep_name, p.rep_id
