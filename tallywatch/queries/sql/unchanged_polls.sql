WITH grid AS (
    SELECT sheet_id, 'daily' AS tab, poll_ts, row_idx, coalesce(cells, []) AS cells FROM daily_grid
    UNION
    SELECT sheet_id, 'home', poll_ts, row_idx, coalesce(cells, []) FROM home_grid
), polls AS (
    SELECT sheet_id, tab, poll_ts,
        coalesce(string_agg(row_idx || to_json(cells) ORDER BY row_idx) FILTER (row_idx >= 3), '')
            AS content
    FROM grid
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(content = lag(content) OVER w, false) AS unchanged FROM polls
    WINDOW w AS (PARTITION BY sheet_id, tab ORDER BY poll_ts)
), runs AS (
    SELECT sheet_id, tab, changed_ts, count(*) AS n
    FROM (
        SELECT *, max(poll_ts) FILTER (NOT unchanged) OVER w AS changed_ts FROM compared
        WINDOW w AS (PARTITION BY sheet_id, tab ORDER BY poll_ts)
    )
    GROUP BY ALL
)
SELECT sheet_id, tab, sum(n)::BIGINT AS n_polls, sum(n - 1)::BIGINT AS n_unchanged,
    max(n - 1) AS longest_run, max(changed_ts) AS last_change_ts
FROM runs
GROUP BY ALL
