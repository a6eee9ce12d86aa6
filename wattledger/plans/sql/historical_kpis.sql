-- uses: staged_readings, daily_totals
SELECT s.plant, count(DISTINCT day) AS day_count,
    avg(energy) FILTER (energy <= 50) AS avg_base,
    avg(energy) FILTER (energy > 50) AS avg_peak,
    avg(total_energy) AS avg_daily_total,
    100 * sum(peak_count) / sum(row_count) AS pct_peak,
    100 * sum(drop_count) / sum(row_count) AS pct_decreasing
FROM staged_readings s JOIN daily_totals d ON s.plant = d.plant AND s.ts::DATE = d.day
GROUP BY s.plant
