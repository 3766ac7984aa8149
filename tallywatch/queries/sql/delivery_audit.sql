WITH expected AS (
    SELECT id AS post_id, sheet_id, n_changes,
        unnest(['chat', 'social']) AS channel, unnest([post_chat, post_social]) AS switch
    FROM (SELECT *, count(*) OVER (PARTITION BY sheet_id, ts) AS n_changes FROM post_daily_data)
    LEFT JOIN sheets USING (sheet_id)
)
SELECT post_id, channel, sheet_id,
    CASE
        WHEN bool_or(outcome = 'sent') THEN 'sent'
        WHEN count(send_id) > 0 THEN 'failed'
        WHEN n_changes > 10 THEN 'withheld'
        WHEN switch IS DISTINCT FROM 'true' THEN 'off'
        ELSE 'lost'
    END AS state,
    count(send_id) AS n_attempts, min(sent_ts) FILTER (outcome = 'sent') AS first_sent_ts
FROM expected
LEFT JOIN (SELECT DISTINCT * FROM send_log) USING (post_id, channel)
GROUP BY post_id, channel, sheet_id, n_changes, switch
