-- uses: daily_counts
SELECT sheet_id, rec_territory, count(*)::INT AS n_points,
    exp(regr_slope(ln(new_cases), -age)) AS daily_factor,
    exp(regr_intercept(ln(new_cases), -age)) AS trend_today
FROM daily_counts
WHERE age BETWEEN 1 AND 14 AND new_cases > 0
GROUP BY ALL
HAVING count(*) >= 5
