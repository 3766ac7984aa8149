-- uses: home_numbers
SELECT sheet_id, poll_ts, row_idx, rec_territory,
    max(number) FILTER (place = 4) AS cases,
    max(number) FILTER (place = 8) AS deaths,
    max(number) FILTER (place = 13) AS recovered,
    max(number) FILTER (place = 17) AS severe,
    max(number) FILTER (place = 21) AS tested,
    max(number) FILTER (place = 24) AS active
FROM home_numbers
GROUP BY ALL
