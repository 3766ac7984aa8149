-- uses: daily_cells
SELECT * EXCLUDE (cell, number), coalesce(number, 0) AS rec_value FROM daily_cells
