-- uses: cases_from_nothing as cases, posts_poll_by_poll
SELECT sheet_id, poll_ts AS ts, rec_dt, rec_territory, rec_value, previous_value
FROM posts_poll_by_poll
