-- uses: todays_snapshot
SELECT * EXCLUDE (reason) FROM todays_snapshot WHERE reason IN ('new', 'raised')
