-- uses: daily_grid_of_payloads as daily_grid, monitor_run
SELECT * FROM monitor_run
