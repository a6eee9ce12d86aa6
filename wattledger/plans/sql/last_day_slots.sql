-- uses: hourly_profile, data_horizon
SELECT plant, (SELECT horizon_date FROM data_horizon) + to_hours(hour_of_day) AS ts, hour_of_day,
    mean_energy AS forecast
FROM hourly_profile
