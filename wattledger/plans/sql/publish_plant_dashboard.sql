-- uses: plant_kpis, daily_metrics, today_energy
SELECT plant, 'kpi' AS panel,
    unnest(['avg_base', 'avg_peak', 'pct_peak', 'pct_decreasing', 'expected_energy']) AS item,
    unnest([avg_base, avg_peak, pct_peak, pct_decreasing, expected_energy]) AS value
FROM plant_kpis
UNION ALL
SELECT plant, 'day', strftime(day, '%Y-%m-%d'), total_energy FROM daily_metrics
UNION ALL
SELECT plant, if(energy IS NULL, 'forecast', 'actual'), printf('%02d', hour_of_day),
    sum(coalesce(energy, forecast))
FROM today_energy
GROUP BY ALL
