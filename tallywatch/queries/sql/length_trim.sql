WITH worded AS (
    SELECT id AS post_id,
        concat_ws(
            ' ',
            status_header,
            format('{:,} new cases in {}.', trunc(rec_value)::HUGEINT, rec_territory),
            status_footer
        ) AS draft,
        CASE WHEN length(draft) > 240 AND trim_tag <> ''
            THEN replace(draft, trim_tag || ' ', '') ELSE draft
        END AS message
    FROM post_daily_data
    LEFT JOIN sheets USING (sheet_id)
    WHERE rec_value IS NOT NULL
)
SELECT post_id, message, length(message)::INT AS n_chars,
    length(message) < length(draft) AS trimmed,
    length(message) > 240 AS too_long
FROM worded
