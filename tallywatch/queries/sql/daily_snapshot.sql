-- uses: accepted_polls, normalize_daily
WITH replacing AS (
    SELECT *
    FROM (SELECT sheet_id, max(poll_ts) AS poll_ts FROM accepted_polls GROUP BY ALL) AS poll
    WHERE poll_ts > ALL (SELECT poll_ts FROM latest_daily_data WHERE sheet_id = poll.sheet_id)
)
SELECT * FROM latest_daily_data ANTI JOIN replacing USING (sheet_id)
UNION ALL
SELECT * EXCLUDE (row_idx, col_idx) FROM normalize_daily JOIN replacing USING (sheet_id, poll_ts)
