WITH RECURSIVE names AS MATERIALIZED (
    SELECT DISTINCT sheet_id, row_idx, cells[2] AS name,
        dense_rank() OVER (PARTITION BY sheet_id ORDER BY poll_ts) AS n
    FROM daily_grid
    WHERE row_idx > 3 AND cells[2] <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.sheet_id, unnest([a.name, b.name]) AS name, unnest([b.name, a.name]) AS other
    FROM names AS a
    JOIN names AS b ON b.sheet_id = a.sheet_id AND b.row_idx = a.row_idx AND b.n = a.n + 1
    WHERE NOT EXISTS (FROM names WHERE sheet_id = a.sheet_id AND n = b.n AND name = a.name)
        AND NOT EXISTS (FROM names WHERE sheet_id = a.sheet_id AND n = a.n AND name = b.name)
), reached AS (
    SELECT sheet_id, name AS rec_territory, name FROM names
    UNION
    SELECT sheet_id, rec_territory, other FROM reached JOIN links USING (sheet_id, name)
)
SELECT sheet_id, rec_territory, first(name ORDER BY last_seen DESC, name) AS current_name,
    count(*) AS n_names
FROM reached
JOIN (SELECT sheet_id, name, max(n) AS last_seen FROM names GROUP BY ALL) USING (sheet_id, name)
GROUP BY ALL
