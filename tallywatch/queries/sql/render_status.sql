-- uses: current_alerts as alerts, worded_alerts
SELECT * FROM worded_alerts
