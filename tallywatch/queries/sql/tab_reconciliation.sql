SELECT *, home_cases - daily_total AS difference,
    CASE
        WHEN home_cases IS NULL THEN 'daily_only'
        WHEN daily_total IS NULL THEN 'home_only'
        WHEN difference = 0 THEN 'equal'
        WHEN difference > 0 THEN 'home_higher'
        ELSE 'daily_higher'
    END AS verdict
FROM (
    SELECT sheet_id, rec_territory, sum(coalesce(rec_value, 0)) AS daily_total
    FROM latest_daily_data
    GROUP BY ALL
)
FULL JOIN (
    SELECT sheet_id, rec_territory, sum(cases) AS home_cases FROM latest_home_data GROUP BY ALL
) USING (sheet_id, rec_territory)
