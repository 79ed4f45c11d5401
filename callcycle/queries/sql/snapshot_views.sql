-- The views under the latest hierarchy (age 1) and the one before (age 2).
SELECT age, view_level, view_code, view_code || ' - ' || coalesce(max(name), '') AS label,
       coalesce(string_agg(DISTINCT n3_id, ',' ORDER BY n3_id), '') AS n3_ids,
       count(*) AS n_positions,
       trim(regexp_replace(strip_accents(lower(label)), '[^a-z0-9]+', '-', 'g'), '-') AS slug,
       left(trim(regexp_replace(label, '[<>:"/\\|?*]', '-', 'g'), '. '), 100) AS folder
FROM (
    SELECT age, n3_id, unnest(['N1', 'N2', 'N3']) AS view_level,
           unnest([n1_id, n2_id, n3_id]) AS view_code, unnest([n1_name, n2_name, n3_name]) AS name
    FROM snapshot_chains
)
WHERE view_code IS NOT NULL
GROUP BY age, view_level, view_code
