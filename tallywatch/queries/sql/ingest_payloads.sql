-- uses: replies
SELECT sheet_id, tab, poll_ts, (generate_subscripts(grid, 1) - 1)::INT AS row_idx,
    unnest(grid) AS cells
FROM replies
