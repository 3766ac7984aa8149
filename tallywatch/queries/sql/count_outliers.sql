WITH filled AS (
    SELECT * FROM raw_daily_data WHERE rec_value <> 0
), centres AS (
    SELECT sheet_id, rec_territory,
        list(rec_value ORDER BY rec_value)[(count(*) + 1) // 2] AS median_value
    FROM filled
    GROUP BY sheet_id, rec_territory
    HAVING count(*) >= 7
), centred AS (
    SELECT *, abs(rec_value - median_value) AS deviation
    FROM filled
    JOIN centres USING (sheet_id, rec_territory)
), spreads AS (
    SELECT sheet_id, rec_territory,
        greatest(list(deviation ORDER BY deviation)[(count(*) + 1) // 2], 1) AS spread
    FROM centred
    GROUP BY sheet_id, rec_territory
)
SELECT id, sheet_id, rec_dt, rec_territory, rec_value, median_value, spread
FROM centred
JOIN spreads USING (sheet_id, rec_territory)
WHERE deviation > 10 * spread
