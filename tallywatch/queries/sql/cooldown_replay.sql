-- uses: cases_under_cooldown as cases, posts_poll_by_poll
SELECT sheet_id, poll_ts AS ts, rec_dt, rec_territory, rec_value FROM posts_poll_by_poll
