-- uses: placed_readings
SELECT * FROM placed_readings WHERE ts < TIMESTAMP '2024-02-11'
