-- The rows of a table `messages`, once for each channel.
SELECT sheet_id, poll_ts, day, territory, channel,
    coalesce(CASE channel WHEN 'chat' THEN post_chat ELSE post_social END = 'true', false)
        AS enabled,
    status,
    CASE channel WHEN 'social' THEN media_path END AS media,
    CASE channel
        WHEN 'chat' THEN json_object('text', status)
        ELSE json_object('status', status, 'media', media_path)
    END::VARCHAR AS payload
FROM (SELECT *, unnest(['chat', 'social']) AS channel FROM messages)
LEFT JOIN sheets USING (sheet_id)
