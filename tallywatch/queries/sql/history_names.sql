-- Every spelling in the daily history with its key and the number of sheets that use it.
SELECT rec_territory, count(DISTINCT sheet_id) AS n_sheets,
    regexp_replace(
        lower(regexp_replace(rec_territory, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '\PL', '', 'g'
    ) AS key
FROM raw_daily_data
GROUP BY rec_territory
