-- uses: placed_readings
SELECT *, lag(reading) OVER series AS previous_reading, lag(reading, 2) OVER series AS start_reading
FROM placed_readings
WINDOW series AS (PARTITION BY plant ORDER BY ts, reading NULLS FIRST)
