-- uses: accepted_polls, normalize_daily
WITH steps AS (
    SELECT *, lag(poll_ts) OVER (PARTITION BY sheet_id ORDER BY poll_ts) AS previous_ts
    FROM accepted_polls
    QUALIFY previous_ts IS NOT NULL
), sides AS (
    SELECT steps.sheet_id, steps.poll_ts, rec_dt, rec_territory,
        sum(rec_value) FILTER (shown_ts = previous_ts) AS old_value,
        sum(rec_value) FILTER (shown_ts = steps.poll_ts) AS new_value
    FROM (SELECT *, unnest([previous_ts, poll_ts]) AS shown_ts FROM steps) AS steps
    JOIN normalize_daily AS fact ON fact.sheet_id = steps.sheet_id AND fact.poll_ts = shown_ts
    GROUP BY ALL
)
SELECT sheet_id, poll_ts, rec_dt, rec_territory,
    CASE
        WHEN old_value IS NULL THEN 'added'
        WHEN new_value IS NULL THEN 'removed'
        WHEN new_value > old_value THEN 'raised'
        ELSE 'lowered'
    END AS kind,
    old_value, new_value, rec_dt < timezone('UTC', poll_ts)::DATE AS late
FROM sides
WHERE old_value IS DISTINCT FROM new_value
