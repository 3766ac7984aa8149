-- uses: country_claims
SELECT iso2, rec_dt, count(*) AS n_sheets, min(claim) AS min_value, median_value,
    max(claim) AS max_value, count(*) FILTER (claim = median_value) AS n_agree
FROM country_claims
JOIN (
    SELECT iso2, rec_dt, list(claim ORDER BY claim)[(count(*) + 1) // 2] AS median_value
    FROM country_claims
    GROUP BY iso2, rec_dt
) USING (iso2, rec_dt)
GROUP BY ALL
