-- uses: replies
SELECT sheet_id, tab, poll_ts, coalesce(len(grid), 0) > 0 AS accepted,
    coalesce(len(grid), 0) AS n_rows, coalesce(len(flatten(grid)), 0) AS n_cells
FROM replies
