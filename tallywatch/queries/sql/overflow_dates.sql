-- uses: daily_labels
SELECT sheet_id, count(DISTINCT poll_ts) AS n_polls, min(poll_ts) AS first_poll_ts,
    count(DISTINCT rec_dt) AS n_dates, min(rec_dt) AS first_dt,
    count(*) FILTER (rec_dt = timezone('UTC', poll_ts)::DATE) AS n_blind_polls
FROM (
    SELECT sheet_id, poll_ts, rec_dt FROM daily_labels
    WHERE rec_dt IS NOT NULL
    GROUP BY ALL
    HAVING min(col_idx) >= 67
)
GROUP BY ALL
