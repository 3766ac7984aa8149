-- uses: daily_counts
-- The curves that are clustered.
SELECT sheet_id, rec_territory, cases, list(so_far / cases ORDER BY rec_dt) AS shape
FROM (
    SELECT *, sum(greatest(new_cases, 0)) OVER series AS cases,
        sum(greatest(new_cases, 0)) OVER (series ORDER BY rec_dt) AS so_far
    FROM daily_counts
    WHERE age BETWEEN 1 AND 14
    WINDOW series AS (PARTITION BY sheet_id, rec_territory)
)
WHERE cases > 0
GROUP BY ALL
HAVING count(*) = 14
