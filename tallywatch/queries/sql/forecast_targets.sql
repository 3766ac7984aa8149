-- uses: daily_counts
-- The counts that the forecast has to predict.
SELECT sheet_id, rec_territory, max(rec_dt) AS rec_dt,
    greatest(arg_min(new_cases, age), 0) AS actual
FROM daily_counts
WHERE age BETWEEN 1 AND 8
GROUP BY ALL
HAVING count(*) = 8
