-- uses: normalize_home
SELECT * EXCLUDE (poll_ts, row_idx), min(poll_ts) AS ts
FROM normalize_home
ANTI JOIN raw_home_data
    USING (sheet_id, rec_territory, cases, deaths, recovered, severe, tested, active)
GROUP BY ALL
