-- uses: staged_readings, remaining_hour_forecast
SELECT plant, ts, hour_of_day, energy, forecast, ts::DATE AS forecast_date
FROM staged_readings
WHERE is_last_day AND energy IS NOT NULL
UNION ALL
SELECT plant, ts, hour_of_day, NULL, forecast, ts::DATE FROM remaining_hour_forecast
