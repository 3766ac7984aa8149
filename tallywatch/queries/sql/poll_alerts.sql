-- uses: process_daily, normalize_daily
SELECT sheet_id, poll_ts, rec_dt AS day, rec_territory AS territory,
    try_cast(trunc(rec_value) AS BIGINT) AS value, try_cast(trunc(summed) AS BIGINT) AS total
FROM process_daily
JOIN (
    SELECT sheet_id, poll_ts, rec_territory, sum(rec_value) AS summed
    FROM normalize_daily
    GROUP BY ALL
) USING (sheet_id, poll_ts, rec_territory)
WHERE NOT suppressed
