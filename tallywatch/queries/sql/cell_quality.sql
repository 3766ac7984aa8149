-- uses: daily_cells
WITH kinds AS (
    SELECT sheet_id, poll_ts, cell,
        CASE
            WHEN cell IS NULL THEN 'missing'
            WHEN regexp_full_match(cell, '[[:space:]\x85\p{Z}]*') THEN 'blank'
            WHEN number IS NULL THEN 'junk'
            WHEN number < 0 THEN 'negative'
            WHEN number <> trunc(number) THEN 'fraction'
            WHEN regexp_full_match(cell, '\d+') THEN 'plain'
            ELSE 'formatted'
        END AS kind,
        count(*) OVER (PARTITION BY sheet_id, cell) AS n_same
    FROM daily_cells
)
SELECT sheet_id, kind, count(*) AS n_cells, count(DISTINCT poll_ts) AS n_polls,
    first(cell ORDER BY n_same DESC, cell) AS top_text
FROM kinds
GROUP BY ALL
