-- uses: cases_from_nothing
SELECT * REPLACE (true AS cooldown) FROM cases_from_nothing
