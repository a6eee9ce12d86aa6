-- uses: staged_readings
SELECT plant, max(ts) AS last_measured_ts FROM staged_readings WHERE energy IS NOT NULL GROUP BY ALL
