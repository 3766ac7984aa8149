-- Every header cell from position 2 on, with its date if it is written in a strict format.
SELECT sheet_id, poll_ts, col_idx, label,
    CAST(CASE
        WHEN label LIKE '0000-%' OR label LIKE '%/0000' THEN NULL
        WHEN regexp_full_match(label, '\d{4}-\d\d-\d\d') THEN try_strptime(label, '%Y-%m-%d')
        WHEN regexp_full_match(label, '\d\d?/\d\d?/\d{4}') THEN try_strptime(label, '%m/%d/%Y')
        WHEN regexp_full_match(label, '\d\d?/\d\d?/\d\d')
            THEN try_strptime(label[:-3] || '20' || label[-2:], '%m/%d/%Y')
    END AS DATE) AS rec_dt
FROM (
    SELECT sheet_id, poll_ts, generate_subscripts(cells, 1) - 1 AS col_idx, unnest(cells) AS label
    FROM (SELECT DISTINCT sheet_id, poll_ts, cells FROM daily_grid WHERE row_idx = 3)
)
WHERE col_idx >= 2
