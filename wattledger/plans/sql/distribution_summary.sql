-- uses: clean_readings
SELECT plant, avg(energy) FILTER (energy <= 50) AS base_mean, max(energy) AS max_energy
FROM clean_readings
GROUP BY plant
