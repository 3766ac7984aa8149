SELECT sheet_id, rec_dt, rec_territory,
    max(rec_value) AS posted_value, max(ts) AS posted_ts, count(*) AS n_posts
FROM post_daily_data
GROUP BY ALL
