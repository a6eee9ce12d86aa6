-- uses: today_energy
SELECT plant, sum(coalesce(energy, 0) + coalesce(forecast, 0)) AS expected_energy
FROM today_energy
GROUP BY plant
