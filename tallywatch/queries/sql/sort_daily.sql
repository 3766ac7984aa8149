SELECT
    row_number() OVER (ORDER BY rec_dt, rec_territory, sheet_id, rec_value NULLS LAST) AS position,
    sheet_id, rec_dt, rec_territory, rec_value
FROM latest_daily_data
