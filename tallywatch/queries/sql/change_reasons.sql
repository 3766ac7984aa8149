-- uses: todays_snapshot
SELECT * EXCLUDE (posted_ts),
    reason IN ('new', 'raised')
        AND count(*) FILTER (reason IN ('new', 'raised')) OVER poll <= 10 AS alerted
FROM todays_snapshot
WINDOW poll AS (PARTITION BY sheet_id, poll_ts)
