-- uses: daily_metrics, last_day_metrics, plant_kpis, missing_hour_forecast, all_exceptions
SELECT table_name, plant, count(*) AS row_count, sum(energy) AS energy_sum
FROM (
    SELECT 'staged_readings' AS table_name, plant, energy FROM staged_readings
    UNION ALL SELECT 'daily_metrics', plant, total_energy FROM daily_metrics
    UNION ALL SELECT 'last_day_metrics', plant, total_energy FROM last_day_metrics
    UNION ALL SELECT 'plant_kpis', plant, expected_energy FROM plant_kpis
    UNION ALL SELECT 'missing_hour_forecast', plant, forecast FROM missing_hour_forecast
    UNION ALL SELECT 'today_energy', plant, coalesce(energy, forecast) FROM today_energy
    UNION ALL SELECT 'all_exceptions', plant, energy FROM all_exceptions
)
GROUP BY ALL
