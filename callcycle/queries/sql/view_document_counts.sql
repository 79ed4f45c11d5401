SELECT view_level, view_code, month,
       (1 + count(rep_id) + coalesce(ceil(sum(n_stores) / 200), 0)
          + coalesce(sum(ceil(n_entries / 200)), 0))::BIGINT AS n_documents
FROM (SELECT view_level, view_code, month FROM dim_view CROSS JOIN report_months)
LEFT JOIN view_roster USING (view_level, view_code, month)
LEFT JOIN (
    SELECT month, rep_id, count(*) AS n_entries
    FROM store_timelines JOIN ingest_route_plan USING (month, store_id)
    GROUP BY ALL
) USING (month, rep_id)
GROUP BY ALL
