-- uses: usable_readings
SELECT *, reading - lag(reading) OVER (PARTITION BY plant ORDER BY ts, reading) AS energy
FROM (
    SELECT * FROM usable_readings
    QUALIFY reading = max(reading) OVER (PARTITION BY plant ORDER BY ts, reading)
)
