-- uses: deviation_deltas
SELECT plant, avg(energy) AS mean_energy FROM deviation_deltas GROUP BY plant
