WITH dates AS (
    SELECT DISTINCT sheet_id, rec_dt FROM latest_daily_data
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY rec_territory) AS line
    FROM (SELECT DISTINCT sheet_id, rec_territory FROM latest_daily_data)
), sums AS (
    SELECT sheet_id, rec_dt, rec_territory, rtrim(rtrim(sum(rec_value)::VARCHAR, '0'), '.') AS text
    FROM latest_daily_data
    GROUP BY ALL
)
SELECT sheet_id, 0 AS line, ['Territory'] || list(rec_dt::VARCHAR ORDER BY rec_dt) AS cells
FROM dates
GROUP BY sheet_id
UNION ALL
SELECT sheet_id, line::INT, [rec_territory] || list(coalesce(text, '') ORDER BY rec_dt)
FROM lines
JOIN dates USING (sheet_id)
LEFT JOIN sums USING (sheet_id, rec_dt, rec_territory)
GROUP BY sheet_id, line, rec_territory
