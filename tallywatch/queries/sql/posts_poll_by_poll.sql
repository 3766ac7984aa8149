-- The rows of a table `cases` that are posted, found by taking each cell's polls one at a time.
-- A case carries its rule (window_minutes, cooldown) and its cell's starting high water.
WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY window_minutes, sheet_id, rec_dt, rec_territory) AS cell,
        dense_rank() OVER (
            PARTITION BY window_minutes, sheet_id, rec_dt, rec_territory ORDER BY poll_ts
        ) AS step
    FROM cases
), polls AS MATERIALIZED (
    SELECT cell, step, poll_ts, window_minutes, cooldown, max(rec_value) AS peak
    FROM numbered
    GROUP BY ALL
), before (cell, step, high, latest) AS (
    SELECT DISTINCT cell, step, posted_value, posted_ts FROM numbered WHERE step = 1
    UNION ALL
    SELECT cell, step + 1, if(posts, peak, high), if(posts, greatest(latest, poll_ts), latest)
    FROM (
        SELECT *, high IS NULL
            OR (peak > high AND (latest > poll_ts - to_minutes(window_minutes)) <> cooldown)
            AS posts
        FROM before
        JOIN polls USING (cell, step)
    )
)
SELECT window_minutes, sheet_id, poll_ts, rec_dt, rec_territory, rec_value, high AS previous_value
FROM numbered
JOIN before USING (cell, step)
WHERE high IS NULL
    OR (rec_value > high AND (latest > poll_ts - to_minutes(window_minutes)) <> cooldown)
