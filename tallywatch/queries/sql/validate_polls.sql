-- uses: daily_labels
WITH polls AS (
    SELECT sheet_id, poll_ts, bool_or(row_idx = 3) AS has_header,
        greatest(least(coalesce(max(len(cells)), 0), 67) - 2, 0) AS n_positions,
        count(DISTINCT row_idx) FILTER (row_idx > 3 AND cells[2] <> '') AS n_lines
    FROM daily_grid
    GROUP BY ALL
), headers AS (
    SELECT sheet_id, poll_ts, count(DISTINCT rec_dt) AS n_dates,
        min(col_idx) FILTER (rec_dt IS NULL) AS col_idx
    FROM (SELECT *, unnest(range(2, n_positions + 2)) AS col_idx FROM polls WHERE has_header)
    LEFT JOIN daily_labels USING (sheet_id, poll_ts, col_idx)
    GROUP BY sheet_id, poll_ts
)
SELECT sheet_id, poll_ts,
    CASE
        WHEN NOT has_header THEN 'no_header'
        WHEN col_idx IS NOT NULL THEN 'bad_label'
        ELSE 'accepted'
    END AS verdict,
    n_positions::INT AS n_positions, coalesce(n_dates, 0)::INT AS n_dates, n_lines,
    col_idx::INT AS bad_position, label AS bad_label
FROM polls
LEFT JOIN headers USING (sheet_id, poll_ts)
LEFT JOIN daily_labels USING (sheet_id, poll_ts, col_idx)
