WITH closing AS (
    SELECT *, timezone('UTC', ts)::DATE AS day FROM raw_home_data
    QUALIFY row_number()
        OVER (PARTITION BY sheet_id, rec_territory, day ORDER BY ts DESC, id DESC) = 1
)
SELECT sheet_id, rec_territory, day, cases, deaths,
    cases - lag(cases) OVER w AS new_cases,
    deaths - lag(deaths) OVER w AS new_deaths,
    recovered - lag(recovered) OVER w AS new_recovered,
    tested - lag(tested) OVER w AS new_tested,
    (day - lag(day) OVER w)::INT AS gap_days,
    CASE WHEN cases > 0 THEN deaths / cases END AS fatality_rate
FROM closing
WINDOW w AS (PARTITION BY sheet_id, rec_territory ORDER BY day)
