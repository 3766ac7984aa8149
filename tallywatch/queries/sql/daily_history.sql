-- uses: unseen_daily_values
SELECT sheet_id, ts, rec_dt, rec_territory, rec_value, false AS added FROM raw_daily_data
UNION ALL BY NAME
SELECT *, true AS added FROM unseen_daily_values
