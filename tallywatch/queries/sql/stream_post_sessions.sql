WITH marked AS (
    SELECT *, ts >= lag(ts) OVER w + INTERVAL 1 HOUR AS starts FROM post_daily_data
    WINDOW w AS (PARTITION BY sheet_id, rec_dt, rec_territory ORDER BY ts)
), threads AS (
    SELECT *, count(*) FILTER (starts) OVER w AS thread FROM marked
    WINDOW w AS (PARTITION BY sheet_id, rec_dt, rec_territory ORDER BY ts)
)
SELECT sheet_id, rec_dt, rec_territory, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS n_posts, max(rec_value) AS max_value
FROM threads
GROUP BY sheet_id, rec_dt, rec_territory, thread
