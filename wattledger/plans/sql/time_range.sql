-- uses: studied_readings
SELECT * FROM studied_readings WHERE ts > TIMESTAMP '2024-01-01'
