WITH posts AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_id, ts) <= 10 AS announced FROM post_daily_data
), shown AS (
    SELECT sheet_id, rec_dt, rec_territory, max(rec_value) AS current_value
    FROM latest_daily_data AS snapshot
    WHERE rec_dt < timezone('UTC', poll_ts)::DATE
        AND rec_dt >= (
            SELECT min(timezone('UTC', ts)::DATE) FROM posts WHERE sheet_id = snapshot.sheet_id
        )
    GROUP BY ALL
)
SELECT sheet_id, rec_dt, rec_territory, current_value,
    greatest(max(rec_value) FILTER (announced), 0) AS announced_value,
    current_value - announced_value AS missed,
    CASE
        WHEN count(rec_value) = 0 THEN 'never_posted'
        WHEN bool_or(rec_value >= current_value) THEN 'withheld'
        ELSE 'rose_later'
    END AS cause
FROM shown
LEFT JOIN posts USING (sheet_id, rec_dt, rec_territory)
GROUP BY sheet_id, rec_dt, rec_territory, current_value
HAVING current_value > announced_value
