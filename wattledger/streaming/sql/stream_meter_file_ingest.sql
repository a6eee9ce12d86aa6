-- uses: delivered_readings
SELECT file_id, plant, ts, ts::DATE AS day, reading
FROM delivered_readings
WHERE plant IS NOT NULL AND ts IS NOT NULL
