-- uses: detect_changes
SELECT 'history' AS target, sheet_id, min(poll_ts) AS ts, rec_dt, rec_territory, rec_value
FROM latest_daily_data
ANTI JOIN raw_daily_data USING (sheet_id, rec_dt, rec_territory, rec_value)
WHERE rec_value IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'ledger', sheet_id, poll_ts, rec_dt, rec_territory, rec_value FROM detect_changes
