-- uses: studied_readings
SELECT count(DISTINCT plant) AS plant_count FROM studied_readings
