SELECT sheet_id, rec_territory, sum(rec_value) AS total,
    try_cast(trunc(sum(rec_value)) AS BIGINT) AS announced_total,
    min(rec_dt) FILTER (rec_value > 0) AS first_case_dt,
    max(rec_dt) FILTER (rec_value > 0) AS last_case_dt
FROM latest_daily_data
GROUP BY ALL
