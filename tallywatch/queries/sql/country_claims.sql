SELECT sheet_id, iso2, rec_dt, max(rec_value) AS claim
FROM latest_daily_data
JOIN country_aliases ON name_key = regexp_replace(
    lower(regexp_replace(rec_territory, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '\PL', '', 'g'
)
WHERE rec_value IS NOT NULL AND rec_dt < timezone('UTC', poll_ts)::DATE
GROUP BY ALL
