-- uses: staged_readings, data_horizon
SELECT plant, max(ts) AS last_ts, max(ts) FILTER (energy IS NOT NULL) AS last_measured_ts,
    horizon_ts, horizon_date, date_diff('minute', last_measured_ts, horizon_ts) AS minutes_behind
FROM staged_readings, data_horizon
GROUP BY plant, horizon_ts, horizon_date
