-- The settled values that the nowcast has to predict.
WITH seen AS (
    SELECT *, timezone('UTC', ts)::DATE AS day, max(day) OVER (PARTITION BY sheet_id) AS last_day
    FROM raw_daily_data
    WHERE rec_value IS NOT NULL
)
SELECT sheet_id, rec_dt, rec_territory,
    last(rec_value ORDER BY ts, id) FILTER (day <= rec_dt) AS early_value,
    last(rec_value ORDER BY ts, id) FILTER (day <= rec_dt + 2) AS settled_value
FROM seen
WHERE last_day >= rec_dt + 3
GROUP BY sheet_id, rec_dt, rec_territory
HAVING early_value > 0
QUALIFY rec_dt = max(rec_dt) OVER (PARTITION BY sheet_id)
