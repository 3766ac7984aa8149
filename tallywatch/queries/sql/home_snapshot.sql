-- uses: normalize_home
WITH replacing AS (
    SELECT * FROM (SELECT sheet_id, max(poll_ts) AS poll_ts FROM home_grid GROUP BY ALL) AS poll
    WHERE poll_ts > ALL (SELECT poll_ts FROM latest_home_data WHERE sheet_id = poll.sheet_id)
)
SELECT * FROM latest_home_data ANTI JOIN replacing USING (sheet_id)
UNION ALL
SELECT * EXCLUDE (row_idx) FROM normalize_home JOIN replacing USING (sheet_id, poll_ts)
