-- uses: staged_readings
SELECT plant, hour_of_day, count(*) AS sample_count, avg(energy) AS mean_energy
FROM staged_readings
WHERE energy IS NOT NULL
GROUP BY ALL
