-- uses: unseen_home_figures
SELECT sheet_id, * EXCLUDE (id, sheet_id), false AS added FROM raw_home_data
UNION ALL BY NAME
SELECT *, true AS added FROM unseen_home_figures
