SELECT id, 'negative' AS rule, sheet_id, rec_territory,
    abs(least(cases, deaths, recovered, severe, tested, active)) AS gap
FROM raw_home_data WHERE least(cases, deaths, recovered, severe, tested, active) < 0
UNION ALL
SELECT id, 'closed_over_cases', sheet_id, rec_territory, deaths + recovered - cases
FROM raw_home_data WHERE deaths + recovered > cases
UNION ALL
SELECT id, 'active_mismatch', sheet_id, rec_territory, abs(cases - deaths - recovered - active)
FROM raw_home_data WHERE active NOT IN (0, cases - deaths - recovered)
UNION ALL
SELECT id, 'severe_over_active', sheet_id, rec_territory, severe - active
FROM raw_home_data WHERE active > 0 AND severe > active
UNION ALL
SELECT id, 'cases_over_tested', sheet_id, rec_territory, cases - tested
FROM raw_home_data WHERE tested > 0 AND cases > tested
