-- uses: replies
WITH judged AS (
    SELECT *,
        CASE
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN reply IS NULL THEN 'malformed'
            WHEN grid IS NULL AND json_type(reply, '$.error') = 'OBJECT' THEN 'error_reply'
            WHEN grid IS NULL THEN 'no_values'
            WHEN len(grid) = 0 THEN 'empty_grid'
        END AS reason
    FROM replies
)
SELECT sheet_id, tab, poll_ts, reason,
    CASE WHEN reason = 'error_reply' AND json_type(reply, '$.error.code') LIKE '%BIGINT'
        THEN try_cast(reply ->> '$.error.code' AS INT)
    END AS error_code,
    (
        SELECT max(good.poll_ts) FROM judged AS good
        WHERE (good.sheet_id, good.tab) = (bad.sheet_id, bad.tab)
            AND good.reason IS NULL AND good.poll_ts < bad.poll_ts
    ) AS last_good_ts
FROM judged AS bad
WHERE reason IS NOT NULL
