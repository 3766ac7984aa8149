-- uses: cases_from_nothing, ledger_high_water
-- The cases of polls later than the stored snapshot, starting from the stored ledger.
SELECT polled.* EXCLUDE (posted_value, posted_ts), marks.posted_value, marks.posted_ts
FROM cases_from_nothing AS polled
LEFT JOIN ledger_high_water AS marks USING (sheet_id, rec_dt, rec_territory)
WHERE NOT EXISTS (
    FROM latest_daily_data AS stored
    WHERE stored.sheet_id = polled.sheet_id AND stored.poll_ts >= polled.poll_ts
)
