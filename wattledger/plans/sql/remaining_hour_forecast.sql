-- uses: last_day_slots, last_measurement
SELECT plant, ts, hour_of_day, forecast
FROM last_day_slots JOIN last_measurement USING (plant)
WHERE hour_of_day > hour(last_measured_ts)
