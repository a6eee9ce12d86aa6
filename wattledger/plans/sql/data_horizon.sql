-- uses: staged_readings
SELECT max(ts::DATE) AS horizon_date, max(ts) AS horizon_ts FROM staged_readings
