-- uses: country_claims
WITH RECURSIVE kept AS MATERIALIZED (
    SELECT sheet_id, iso2, rec_dt, ln(1 + greatest(claim, 0)) AS x FROM country_claims
    QUALIFY count(*) OVER (PARTITION BY iso2, rec_dt) >= 2
), weights AS (
    SELECT sheet_id, count(*) AS n_claims, 1::DOUBLE AS weight, 0 AS step FROM kept GROUP BY ALL
    UNION ALL
    SELECT sheet_id, count(*), 1 / (0.01 + avg((x - consensus) ** 2)), step + 1
    FROM (
        SELECT *, sum(weight * x) OVER w / sum(weight) OVER w AS consensus
        FROM kept
        JOIN weights USING (sheet_id)
        WHERE step < 10
        WINDOW w AS (PARTITION BY iso2, rec_dt)
    )
    GROUP BY sheet_id, step
)
SELECT sheet_id, n_claims, weight FROM weights WHERE step = 10
