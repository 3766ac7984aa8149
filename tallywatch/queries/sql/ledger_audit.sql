WITH compared AS (
    SELECT post.id AS post_id, sheet_id, post.ts, rec_dt, rec_territory, post.rec_value,
        max(other.rec_value) FILTER (other.ts < post.ts) AS previous_value,
        max(other.ts) FILTER (other.ts < post.ts) AS previous_ts,
        bool_or(other.id < post.id AND other.ts = post.ts AND other.rec_value = post.rec_value)
            AS repeats
    FROM post_daily_data AS post
    JOIN post_daily_data AS other USING (sheet_id, rec_dt, rec_territory)
    GROUP BY ALL
)
SELECT * EXCLUDE (previous_ts, repeats),
    CASE
        WHEN coalesce(rec_value, 0) <= 0 THEN 'not_positive'
        WHEN rec_dt <> timezone('UTC', ts)::DATE THEN 'wrong_day'
        WHEN repeats THEN 'repeat'
        WHEN rec_value <= previous_value THEN 'not_higher'
        WHEN previous_value IS NOT NULL AND previous_ts <= ts - INTERVAL 1 HOUR THEN 'too_late'
    END AS fault
FROM compared
WHERE fault IS NOT NULL
