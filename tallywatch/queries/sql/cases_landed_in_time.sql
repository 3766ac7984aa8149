-- uses: cases_from_nothing, landing_routes
SELECT * FROM cases_from_nothing JOIN landing_routes USING (sheet_id, poll_ts)
WHERE route = 'applied'
