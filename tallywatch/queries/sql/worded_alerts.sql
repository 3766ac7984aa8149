-- The rows of a table `alerts`, each with its message.
WITH keyed AS (
    SELECT *, regexp_replace(
        lower(regexp_replace(territory, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '\PL', '', 'g'
    ) AS name_key
    FROM alerts
), parts AS (
    SELECT *, format('{:,}', value) AS v, format('{:,}', total) AS t,
        coalesce(chr(127397 + ascii(iso2[1])) || chr(127397 + ascii(iso2[2])), '') || ' '
            || CASE WHEN name_key = '' THEN territory ELSE '#' || name_key END AS p
    FROM keyed
    LEFT JOIN country_aliases USING (name_key)
)
SELECT sheet_id, poll_ts, day, territory, value, total,
    CASE WHEN value IS NOT NULL AND total IS NOT NULL THEN concat_ws(
        chr(10) || chr(10),
        status_header,
        CASE
            WHEN value = 1 AND total = 1 THEN format('First case reported in {}.', p)
            WHEN value = 1 THEN format('A new case reported today in {}. Raises total to {}.', p, t)
            WHEN value = total THEN format('First {} cases reported in {}.', v, p)
            ELSE format('{} new cases reported today in {}. Raises total to {}.', v, p, t)
        END,
        status_footer
    ) END AS status
FROM parts
LEFT JOIN sheets USING (sheet_id)
