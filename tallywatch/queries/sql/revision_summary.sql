WITH sightings AS (
    SELECT * FROM raw_daily_data
    WHERE rec_value <> 0
    QUALIFY row_number()
        OVER (PARTITION BY sheet_id, rec_dt, rec_territory, rec_value ORDER BY ts, id) = 1
), ordered AS (
    SELECT *, row_number() OVER w AS n, lag(rec_value) OVER w AS before FROM sightings
    WINDOW w AS (PARTITION BY sheet_id, rec_dt, rec_territory ORDER BY ts, id)
)
SELECT sheet_id, rec_dt, rec_territory, count(*) AS n_values,
    arg_min(rec_value, n) AS first_value, arg_min(ts, n) AS first_ts,
    arg_max(rec_value, n) AS newest_value, arg_max(ts, n) AS newest_ts,
    min(rec_value) AS min_value, max(rec_value) AS max_value,
    count(*) FILTER (rec_value < before) AS n_drops,
    count(*) FILTER (n > 1 AND timezone('UTC', ts)::DATE > rec_dt) AS n_late
FROM ordered
GROUP BY ALL
HAVING count(*) >= 2
