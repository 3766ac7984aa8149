-- uses: cases_under_each_window as cases, posts_poll_by_poll
SELECT window_minutes, max_changes, coalesce(sum(n), 0)::BIGINT AS n_posts,
    count(*) FILTER (n > max_changes) AS n_suppressed_polls,
    coalesce(sum(n) FILTER (n <= max_changes), 0)::BIGINT AS n_alerts
FROM (
    SELECT *, unnest([5, 10, 20]) AS max_changes
    FROM unnest([30, 60, 120, 1440]) AS windows (window_minutes)
)
LEFT JOIN (
    SELECT window_minutes, sheet_id, poll_ts, count(*) AS n FROM posts_poll_by_poll GROUP BY ALL
) USING (window_minutes)
GROUP BY ALL
