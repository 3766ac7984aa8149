WITH ordered AS (
    SELECT *, row_number() OVER w AS n,
        lag(poll_ts) OVER w AS before, lead(poll_ts) OVER w AS after,
        count(*) FILTER (outcome = 'ok') OVER w AS run
    FROM (SELECT DISTINCT * FROM fetch_log)
    WINDOW w AS (PARTITION BY sheet_id, tab ORDER BY poll_ts, fetch_id)
)
SELECT first(fetch_id ORDER BY n) AS first_fetch_id, sheet_id, tab,
    min(poll_ts) AS start_ts, max(poll_ts) AS end_ts,
    count(*) AS n_failed, count(*) FILTER (outcome = 'timeout') AS n_timeouts,
    first(before ORDER BY n) AS last_ok_ts, last(after ORDER BY n) AS next_ok_ts,
    coalesce(next_ok_ts >= last_ok_ts + INTERVAL 1 HOUR, false) AS over_window
FROM ordered
WHERE outcome <> 'ok'
GROUP BY sheet_id, tab, run
