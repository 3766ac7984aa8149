-- Every payload once, with its JSON object and its grid if it has them.
SELECT sheet_id, tab, poll_ts, body,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END
        AS reply,
    from_json(reply -> 'values', '[["VARCHAR"]]') AS grid
FROM (SELECT DISTINCT * FROM payloads)
