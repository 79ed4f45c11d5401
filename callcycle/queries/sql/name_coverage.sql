SELECT count(n_rows) AS registry_stores, count(planned) AS planned_stores,
       count(store_name) FILTER (planned) AS planned_named,
       planned_stores - planned_named AS planned_unnamed,
       count(store_name) FILTER (planned IS NULL) AS named_off_plan,
       coalesce(max(length(store_name)), 0)::INT AS max_name_length,
       count(*) FILTER (length(store_name) =
           (SELECT max(length(store_name)) FROM ingest_store_registry)) AS n_at_max_length
FROM ingest_store_registry
FULL JOIN (SELECT DISTINCT store_id, true AS planned FROM ingest_route_plan) USING (store_id)
