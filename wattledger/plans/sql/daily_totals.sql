-- uses: staged_readings
SELECT plant, ts::DATE AS day, sum(energy) AS total_energy, avg(energy) AS mean_energy,
    sum(energy) FILTER (energy <= 50) AS base_energy, count(*) FILTER (energy <= 50) AS base_count,
    sum(energy) FILTER (energy > 50) AS peak_energy, count(*) FILTER (energy > 50) AS peak_count,
    count(*) FILTER (is_decreasing) AS drop_count, count(*) AS row_count
FROM staged_readings
WHERE NOT is_last_day
GROUP BY ALL
