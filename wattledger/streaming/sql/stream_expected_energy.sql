-- uses: last_measurement, today_energy, data_horizon
SELECT plant, (SELECT horizon_date FROM data_horizon) AS forecast_date,
    coalesce(sum(energy), 0) AS actual_energy, coalesce(sum(forecast), 0) AS forecast_energy,
    actual_energy + forecast_energy AS expected_energy
FROM last_measurement LEFT JOIN today_energy USING (plant)
GROUP BY plant
