SELECT tab, to_timestamp(floor(epoch(poll_ts) / 3600) * 3600) AS hour_start,
    count(*) AS n_fetches,
    count(*) FILTER (outcome <> 'ok') AS n_failed,
    count(*) FILTER (outcome = 'timeout') AS n_timeouts,
    count(*) FILTER (http_status = 429) AS n_throttled,
    avg(duration_ms) FILTER (outcome = 'ok') AS mean_ok_ms
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY ALL
