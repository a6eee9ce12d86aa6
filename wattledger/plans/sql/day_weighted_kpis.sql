-- uses: daily_totals
SELECT plant, count(*) AS day_count, avg(total_energy) AS avg_daily_total,
    100 * sum(peak_count) / sum(row_count) AS pct_peak,
    100 * sum(drop_count) / sum(row_count) AS pct_decreasing
FROM daily_totals
GROUP BY plant
