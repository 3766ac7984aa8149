-- uses: daily_counts
SELECT sheet_id, rec_dt,
    (row_number() OVER (day ORDER BY new_cases DESC, rec_territory))::INT AS place,
    rec_territory, new_cases, new_cases / sum(new_cases) OVER day AS share
FROM daily_counts
WHERE new_cases > 0
WINDOW day AS (PARTITION BY sheet_id, rec_dt)
QUALIFY place <= 10
