SELECT ['territory', 'week', NULL, 'sheet'][grouping(week_start, rec_territory) + 1] AS level,
    sheet_id, week_start, rec_territory, sum(coalesce(rec_value, 0)) AS cases,
    count(DISTINCT rec_dt) AS n_dates,
    count(DISTINCT rec_territory) FILTER (rec_value > 0) AS n_affected
FROM (SELECT *, date_trunc('week', rec_dt)::DATE AS week_start FROM latest_daily_data)
GROUP BY sheet_id, ROLLUP (week_start, rec_territory)
