-- Each view with each of its supervisors.
SELECT view_level, view_code, unnest(string_split(n3_ids, ',')) AS n3_id
FROM dim_view
WHERE n3_ids <> ''
