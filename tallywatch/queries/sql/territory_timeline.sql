SELECT sheet_id, rec_dt,
    row_number() OVER (PARTITION BY sheet_id, rec_dt ORDER BY ts, source, rec_value NULLS LAST)
        AS seq,
    source, ts, rec_value
FROM (
    SELECT 'history' AS source, * FROM raw_daily_data
    UNION ALL BY NAME
    SELECT 'ledger' AS source, * FROM post_daily_data
    UNION ALL BY NAME
    SELECT 'snapshot' AS source, poll_ts AS ts, * FROM latest_daily_data
)
WHERE rec_territory = 'Velmorath'
