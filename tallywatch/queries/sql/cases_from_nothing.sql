-- uses: todays_cases
-- All polls' cases under the usual rule, with nothing posted yet.
SELECT *, 60 AS window_minutes, false AS cooldown,
    NULL::DECIMAL(38, 6) AS posted_value, NULL::TIMESTAMPTZ AS posted_ts
FROM todays_cases
