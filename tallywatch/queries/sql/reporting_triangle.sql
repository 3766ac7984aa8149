WITH revisions AS (
    SELECT *, rec_value - lag(rec_value) OVER w AS step
    FROM raw_daily_data
    WHERE rec_value IS NOT NULL
    WINDOW w AS (PARTITION BY sheet_id, rec_dt, rec_territory ORDER BY ts, id)
    QUALIFY step <> 0 AND ts <> lag(ts) OVER w
), cells AS (
    SELECT rec_dt, (timezone('UTC', ts)::DATE - rec_dt)::INT AS delay_days,
        count(*) AS n_revisions, count(DISTINCT sheet_id) AS n_sheets,
        sum(greatest(step, 0)) AS added, sum(greatest(-step, 0)) AS removed
    FROM revisions
    GROUP BY ALL
)
SELECT *, sum(added - removed) OVER (PARTITION BY rec_dt ORDER BY delay_days) AS net_so_far
FROM cells
