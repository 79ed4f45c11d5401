-- One row per store of every hierarchy snapshot, with unwrapped names.
SELECT age, store_id, row_id,
       levels[1].id AS n1_id, names[1] AS n1_name, levels[2].id AS n2_id, names[2] AS n2_name,
       levels[3].id AS n3_id, names[3] AS n3_name, levels[4].id AS n4_id, names[4] AS n4_name
FROM (
    SELECT *, [CASE WHEN regexp_extract(l.name, '.\( *(\d+) *\)$', 1) = l.id
                    THEN trim(regexp_replace(regexp_replace(l.name, '\([ \d]+\)$', ''), '^_(.)', '\1'))
                    ELSE l.name END FOR l IN levels] AS names
    FROM org_lines
    WHERE row_id = kept_row_id
)
