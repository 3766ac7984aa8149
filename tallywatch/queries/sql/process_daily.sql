-- uses: cases_after_stored_state as cases, posts_poll_by_poll
SELECT sheet_id, poll_ts, rec_dt, rec_territory, rec_value,
    count(*) OVER (PARTITION BY sheet_id, poll_ts) > 10 AS suppressed
FROM posts_poll_by_poll
