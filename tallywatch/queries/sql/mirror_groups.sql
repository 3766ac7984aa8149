WITH RECURSIVE rare AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY sheet_id) AS n_rare
    FROM (
        SELECT * FROM (SELECT DISTINCT * EXCLUDE (poll_ts) FROM latest_daily_data)
        WHERE rec_value > 0
        QUALIFY count(*) OVER (PARTITION BY rec_dt, rec_territory, rec_value) <= 20
    )
), links AS MATERIALIZED (
    SELECT a.sheet_id AS member, b.sheet_id AS other
    FROM rare AS a
    JOIN rare AS b USING (rec_dt, rec_territory, rec_value)
    WHERE a.sheet_id <> b.sheet_id
    GROUP BY a.sheet_id, b.sheet_id, a.n_rare, b.n_rare
    HAVING count(*) >= greatest(10, a.n_rare / 2, b.n_rare / 2)
), reached AS (
    SELECT sheet_id, sheet_id AS member FROM latest_daily_data
    UNION
    SELECT sheet_id, other FROM reached JOIN links USING (member)
)
SELECT sheet_id, min(member) AS group_id, count(*) AS n_sheets,
    (SELECT count(*) FROM links WHERE links.member = sheet_id) AS n_links
FROM reached
GROUP BY sheet_id
