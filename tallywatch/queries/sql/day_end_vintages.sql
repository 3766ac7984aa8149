-- uses: accepted_polls, normalize_daily
WITH closing AS (
    SELECT sheet_id, timezone('UTC', poll_ts)::DATE AS day, max(poll_ts) AS poll_ts
    FROM accepted_polls
    GROUP BY 1, 2
), published AS (
    SELECT sheet_id, day, rec_territory, poll_ts, sum(rec_value) AS published_total,
        sum(rec_value) FILTER (rec_dt = day) AS published_value
    FROM normalize_daily
    JOIN closing USING (sheet_id, poll_ts)
    GROUP BY ALL
), newest AS (
    SELECT sheet_id, rec_dt AS day, rec_territory, sum(rec_value) AS final_value
    FROM normalize_daily AS fact
    WHERE poll_ts = (SELECT max(poll_ts) FROM closing WHERE sheet_id = fact.sheet_id)
    GROUP BY ALL
)
SELECT * FROM published LEFT JOIN newest USING (sheet_id, day, rec_territory)
