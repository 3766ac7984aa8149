-- uses: normalize_home
WITH polls AS (
    SELECT *, row_number() OVER w AS n, lead(poll_ts) OVER w AS next_ts
    FROM (SELECT DISTINCT sheet_id, poll_ts FROM home_grid)
    WINDOW w AS (PARTITION BY sheet_id ORDER BY poll_ts)
), upper_lines AS (
    SELECT * FROM normalize_home
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY sheet_id, poll_ts, rec_territory)
), runs AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY sheet_id, rec_territory, cases, deaths, recovered, severe, tested, active
        ORDER BY n
    ) AS run
    FROM upper_lines
    JOIN polls USING (sheet_id, poll_ts)
)
SELECT sheet_id, rec_territory, min(poll_ts) AS valid_from, last(next_ts ORDER BY n) AS valid_to,
    count(*) AS n_polls, cases, deaths, recovered, severe, tested, active
FROM runs
GROUP BY sheet_id, rec_territory, cases, deaths, recovered, severe, tested, active, run
