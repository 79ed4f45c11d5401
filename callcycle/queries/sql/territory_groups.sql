WITH RECURSIVE links AS (
    SELECT DISTINCT a.rep_id, b.rep_id AS other
    FROM planned_stores a JOIN planned_stores b USING (store_id)
), reachable AS (
    SELECT rep_id, other FROM links
    UNION SELECT r.rep_id, l.other FROM reachable r JOIN links l ON l.rep_id = r.other
), members AS (
    SELECT rep_id, min(other) AS territory_id FROM reachable GROUP BY rep_id
)
SELECT *
FROM members
JOIN (
    SELECT territory_id, count(DISTINCT rep_id) AS n_reps, count(DISTINCT store_id) AS n_stores
    FROM members JOIN planned_stores USING (rep_id)
    GROUP BY territory_id
) USING (territory_id)
