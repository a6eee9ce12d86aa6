-- uses: delivered_readings as meter_readings, refresh_report_tables
SELECT 'raw_readings' AS table_name, count(*) AS row_count, count(DISTINCT plant) AS plant_count
FROM load_meter_csv
UNION ALL
SELECT table_name, coalesce(sum(row_count), 0)::BIGINT, count(plant)
FROM unnest([
    'staged_readings', 'daily_metrics', 'last_day_metrics', 'plant_kpis',
    'missing_hour_forecast', 'today_energy', 'all_exceptions'
]) AS names(table_name)
LEFT JOIN refresh_report_tables USING (table_name)
GROUP BY table_name
