-- uses: monitor_run
SELECT sheet_id, poll_ts, day, territory, channel, status,
    CASE
        WHEN NOT enabled THEN 'dry_run'
        WHEN status IS NULL OR (channel = 'social' AND media_path IS NULL) THEN 'failed'
        ELSE 'sent'
    END AS outcome
FROM monitor_run
LEFT JOIN sheets USING (sheet_id)
