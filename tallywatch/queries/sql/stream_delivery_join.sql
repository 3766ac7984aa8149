SELECT DISTINCT send_id, post_id, channel, sheet_id, rec_territory,
    (epoch_us(sent_ts) - epoch_us(ts)) // 1000 AS latency_ms
FROM send_log
JOIN post_daily_data ON id = post_id
WHERE outcome = 'sent' AND sent_ts BETWEEN ts AND ts + INTERVAL 10 MINUTE
