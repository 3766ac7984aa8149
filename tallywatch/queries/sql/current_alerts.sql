-- uses: detect_changes, territory_totals
SELECT sheet_id, poll_ts, rec_dt AS day, rec_territory AS territory,
    try_cast(trunc(rec_value) AS BIGINT) AS value, announced_total AS total
FROM detect_changes
JOIN territory_totals USING (sheet_id, rec_territory)
QUALIFY count(*) OVER (PARTITION BY sheet_id, poll_ts) <= 10
