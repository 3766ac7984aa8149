-- Every home line that names a territory, with the number at each position that is ever read.
WITH texts AS (
    SELECT sheet_id, poll_ts, row_idx, cells[3] AS rec_territory, place,
        regexp_replace(
            translate(cells[place + 1], ignored, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g'
        ) AS text
    FROM (SELECT DISTINCT sheet_id, poll_ts, row_idx, cells FROM home_grid),
        (SELECT unnest([4, 8, 13, 17, 21, 24]), ',' UNION ALL VALUES (5, '+,'), (10, '%'))
            AS places (place, ignored)
    WHERE row_idx >= 3 AND NOT regexp_full_match(cells[3], '[[:space:]\x85\p{Z}]*|0')
)
SELECT * EXCLUDE (text),
    coalesce(CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(text AS DECIMAL(38, 6))
    END, 0) AS number
FROM texts
