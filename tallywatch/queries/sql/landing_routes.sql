-- uses: validate_polls
WITH landed AS (
    SELECT sheet_id, poll_ts, verdict, min(landed_ts) AS landed_ts
    FROM daily_grid
    JOIN validate_polls USING (sheet_id, poll_ts)
    GROUP BY ALL
)
SELECT sheet_id, poll_ts,
    CASE
        WHEN verdict <> 'accepted' THEN 'rejected'
        WHEN EXISTS (
            FROM landed AS other
            WHERE other.sheet_id = poll.sheet_id AND other.verdict = 'accepted'
                AND other.poll_ts > poll.poll_ts AND other.landed_ts < poll.landed_ts
        ) THEN 'history_only'
        ELSE 'applied'
    END AS route
FROM landed AS poll
