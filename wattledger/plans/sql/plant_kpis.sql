-- uses: historical_kpis, expected_energy
SELECT * EXCLUDE (day_count) FROM historical_kpis LEFT JOIN expected_energy USING (plant)
