-- uses: normalize_home, unseen_home_figures
SELECT sheet_id, poll_ts,
    (
        SELECT count(*) FROM normalize_home AS line
        WHERE line.sheet_id = poll.sheet_id AND line.poll_ts = poll.poll_ts
    ) AS n_rows,
    (
        SELECT count(*) FROM unseen_home_figures AS added
        WHERE added.sheet_id = poll.sheet_id AND added.ts = poll.poll_ts
    ) AS n_new,
    NOT EXISTS (
        FROM latest_home_data AS stored
        WHERE stored.sheet_id = poll.sheet_id AND stored.poll_ts >= poll.poll_ts
    ) AS replaced
FROM (SELECT DISTINCT sheet_id, poll_ts FROM home_grid) AS poll
