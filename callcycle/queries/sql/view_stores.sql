-- The store months of reported months, once per view that holds their rep.
SELECT view_level, view_code, closed, as_of, s.*
FROM store_month s
JOIN report_months USING (month)
JOIN resolve_org_chain USING (rep_id)
JOIN view_members USING (n3_id)
