-- uses: cases_from_nothing
SELECT * REPLACE (unnest([30, 60, 120, 1440]) AS window_minutes) FROM cases_from_nothing
