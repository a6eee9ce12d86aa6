-- uses: staged_readings
SELECT plant, date_trunc('hour', ts - INTERVAL 1 MINUTE) AS hour, sum(energy) AS energy
FROM staged_readings
WHERE energy IS NOT NULL
GROUP BY ALL
