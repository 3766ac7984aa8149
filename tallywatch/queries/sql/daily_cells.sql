-- uses: daily_labels, accepted_polls
-- Every fact with its raw cell, and the number in it if there is one.
WITH cells AS (
    SELECT sheet_id, poll_ts, row_idx, col_idx::INT AS col_idx, rec_dt,
        cells[2] AS rec_territory, cells[col_idx + 1] AS cell,
        regexp_replace(translate(cell, '+,', ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS text
    FROM (SELECT DISTINCT sheet_id, poll_ts, row_idx, cells FROM daily_grid)
    JOIN accepted_polls USING (sheet_id, poll_ts)
    JOIN daily_labels USING (sheet_id, poll_ts)
    WHERE row_idx > 3 AND cells[2] <> '' AND col_idx <= 66
)
SELECT * EXCLUDE (text),
    CASE WHEN regexp_full_match(text, '-?(\d+\.?\d*|\.\d+)([eE]-?\d+)?')
        THEN try_cast(text AS DECIMAL(38, 6))
    END AS number
FROM cells
