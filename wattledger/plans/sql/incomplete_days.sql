-- uses: daily_metrics
SELECT plant, day, total_hours, 'NOT 24' AS status FROM daily_metrics WHERE total_hours <> 24
