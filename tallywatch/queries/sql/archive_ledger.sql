SELECT id, CASE WHEN rec_dt < cutoff THEN 'archive' ELSE 'live' END AS place,
    ts, sheet_id, rec_dt, rec_territory, rec_value
FROM post_daily_data
LEFT JOIN (
    SELECT sheet_id, min(timezone('UTC', poll_ts)::DATE) AS cutoff
    FROM latest_daily_data
    GROUP BY ALL
) USING (sheet_id)
