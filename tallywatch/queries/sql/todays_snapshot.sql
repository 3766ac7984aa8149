-- uses: ledger_high_water
-- Today's snapshot rows, with their cell's high water and what the alert rule makes of them.
SELECT snapshot.*, posted_value, posted_ts,
    CASE
        WHEN coalesce(rec_value, 0) <= 0 THEN 'not_positive'
        WHEN posted_value IS NULL THEN 'new'
        WHEN rec_value = posted_value THEN 'unchanged'
        WHEN rec_value < posted_value THEN 'lowered'
        WHEN posted_ts > poll_ts - INTERVAL 1 HOUR THEN 'raised'
        ELSE 'raised_too_late'
    END AS reason
FROM latest_daily_data AS snapshot
LEFT JOIN ledger_high_water USING (sheet_id, rec_dt, rec_territory)
WHERE rec_dt = timezone('UTC', poll_ts)::DATE
