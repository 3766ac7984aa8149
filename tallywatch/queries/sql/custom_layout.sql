-- uses: home_numbers
SELECT sheet_id, poll_ts, row_idx, rec_territory,
    max(number) FILTER (place = 5) AS new_cases,
    max(number) FILTER (place = 10) AS death_percent
FROM home_numbers
GROUP BY ALL
