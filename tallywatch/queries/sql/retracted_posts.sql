SELECT sheet_id, rec_dt, rec_territory, if(current_value IS NULL, 'removed', 'lowered') AS kind,
    max(rec_value) AS posted_value, current_value,
    posted_value - coalesce(current_value, 0) AS excess,
    min(ts) FILTER (rec_value > coalesce(current_value, 0)) AS first_wrong_ts
FROM post_daily_data
LEFT JOIN (
    SELECT sheet_id, rec_dt, rec_territory, max(rec_value) AS current_value
    FROM latest_daily_data
    GROUP BY ALL
) USING (sheet_id, rec_dt, rec_territory)
WHERE sheet_id IN (SELECT sheet_id FROM latest_daily_data)
GROUP BY sheet_id, rec_dt, rec_territory, current_value
HAVING posted_value > 0 AND (current_value IS NULL OR current_value < posted_value)
