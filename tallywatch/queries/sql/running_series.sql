-- uses: daily_counts
SELECT *, CASE WHEN prior_week_cases > 0 THEN week_cases / prior_week_cases END AS week_ratio
FROM (
    SELECT sheet_id, rec_territory, day.rec_dt, day.new_cases,
        sum(other.new_cases) AS running_total,
        sum(other.new_cases) FILTER (other.age - day.age < 7) AS week_cases,
        coalesce(sum(other.new_cases) FILTER (other.age - day.age BETWEEN 7 AND 13), 0)
            AS prior_week_cases
    FROM daily_counts AS day
    JOIN daily_counts AS other USING (sheet_id, rec_territory)
    WHERE other.rec_dt <= day.rec_dt
    GROUP BY ALL
)
