-- uses: normalize_home
SELECT sheet_id, row_idx, * EXCLUDE (sheet_id, row_idx)
FROM normalize_home AS line
WHERE poll_ts = (SELECT max(poll_ts) FROM home_grid WHERE sheet_id = line.sheet_id)
