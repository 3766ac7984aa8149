-- uses: landing_routes, cases_landed_in_time as cases, posts_poll_by_poll
SELECT sheet_id, poll_ts, route, count(rec_value) AS n_posts
FROM landing_routes
LEFT JOIN posts_poll_by_poll USING (sheet_id, poll_ts)
GROUP BY ALL
