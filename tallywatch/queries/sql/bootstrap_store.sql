SELECT table_name, sheet_id, count(*) AS n_rows, count(DISTINCT rec_territory) AS n_territories,
    max(ts) AS newest_ts, coalesce(sum(rec_value), 0) AS value_sum
FROM (
    SELECT 'raw_daily_data' AS table_name, sheet_id, rec_territory, ts, rec_value
    FROM raw_daily_data
    UNION ALL
    SELECT 'post_daily_data', sheet_id, rec_territory, ts, rec_value FROM post_daily_data
    UNION ALL
    SELECT 'latest_daily_data', sheet_id, rec_territory, poll_ts, rec_value FROM latest_daily_data
    UNION ALL
    SELECT 'raw_home_data', sheet_id, rec_territory, ts, cases FROM raw_home_data
    UNION ALL
    SELECT 'latest_home_data', sheet_id, rec_territory, poll_ts, cases FROM latest_home_data
)
GROUP BY ALL
