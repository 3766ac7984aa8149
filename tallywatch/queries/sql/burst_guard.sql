SELECT sheet_id, ts, count(*) AS n_changes, n_changes > 10 AS suppressed,
    if(suppressed, 0, n_changes) AS n_alerts,
    if(suppressed, list_sort(list(DISTINCT rec_territory)), []) AS withheld
FROM post_daily_data
GROUP BY sheet_id, ts
