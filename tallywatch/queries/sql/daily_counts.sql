-- Each series' count per date, with the date's age in days before its sheet's newest poll.
SELECT sheet_id, rec_territory, rec_dt, sum(coalesce(rec_value, 0)) AS new_cases,
    today - rec_dt AS age
FROM (
    SELECT *, max(timezone('UTC', poll_ts)::DATE) OVER (PARTITION BY sheet_id) AS today
    FROM latest_daily_data
)
GROUP BY ALL
