-- uses: poll_alerts as alerts, worded_alerts as messages, addressed_messages
SELECT * EXCLUDE (media, payload) FROM addressed_messages
