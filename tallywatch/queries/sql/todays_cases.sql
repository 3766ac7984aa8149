-- uses: normalize_daily
SELECT * FROM normalize_daily WHERE rec_value > 0 AND rec_dt = timezone('UTC', poll_ts)::DATE
