-- The posts whose retraction has to be predicted, with what became of them.
SELECT id AS post_id, sheet_id, shown < rec_value AS retracted
FROM post_daily_data
JOIN (
    SELECT sheet_id, rec_dt, rec_territory, max(rec_value) AS shown
    FROM latest_daily_data
    WHERE rec_value IS NOT NULL AND rec_dt < timezone('UTC', poll_ts)::DATE
    GROUP BY ALL
) USING (sheet_id, rec_dt, rec_territory)
WHERE rec_value > 0
QUALIFY rec_dt >= max(rec_dt) OVER (PARTITION BY sheet_id) - 1
