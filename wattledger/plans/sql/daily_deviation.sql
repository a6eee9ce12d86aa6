-- uses: deviation_deltas, mean_energy
SELECT plant, ts::DATE AS day, avg(energy) AS day_mean, m.mean_energy AS overall_mean,
    avg(energy) - m.mean_energy AS deviation
FROM deviation_deltas JOIN mean_energy m USING (plant)
GROUP BY plant, day, m.mean_energy
