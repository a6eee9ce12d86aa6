-- uses: placed_readings
SELECT * FROM placed_readings WHERE reading IS NOT NULL
