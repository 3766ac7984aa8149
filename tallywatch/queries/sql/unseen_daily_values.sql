-- uses: normalize_daily
SELECT sheet_id, rec_dt, rec_territory, rec_value, min(poll_ts) AS ts
FROM normalize_daily
ANTI JOIN raw_daily_data USING (sheet_id, rec_dt, rec_territory, rec_value)
GROUP BY ALL
