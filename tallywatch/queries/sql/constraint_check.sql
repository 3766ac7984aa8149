SELECT table_name, rule, sheet_id, rec_dt, rec_territory, count(*) AS n_rows
FROM (
    SELECT 'latest_daily_data' AS table_name, 'repeated_key' AS rule, * FROM latest_daily_data
    QUALIFY count(*) OVER (PARTITION BY sheet_id, rec_dt, rec_territory) > 1
    UNION ALL BY NAME
    SELECT 'latest_home_data' AS table_name, 'repeated_key' AS rule, * FROM latest_home_data
    QUALIFY count(*) OVER (PARTITION BY sheet_id, rec_territory) > 1
    UNION ALL BY NAME
    SELECT 'raw_daily_data' AS table_name, 'repeated_tuple' AS rule, * FROM raw_daily_data
    QUALIFY count(rec_value) OVER (PARTITION BY sheet_id, rec_dt, rec_territory, rec_value) > 1
    UNION ALL BY NAME
    SELECT 'null_value' AS rule, *
    FROM (
        SELECT 'latest_daily_data' AS table_name, * FROM latest_daily_data
        UNION ALL BY NAME
        SELECT 'raw_daily_data' AS table_name, * FROM raw_daily_data
        UNION ALL BY NAME
        SELECT 'post_daily_data' AS table_name, * FROM post_daily_data
    )
    WHERE rec_value IS NULL
)
GROUP BY ALL
