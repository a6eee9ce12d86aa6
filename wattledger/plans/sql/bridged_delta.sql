-- uses: drop_decreasing
SELECT *,
    reading - lag(reading) OVER (PARTITION BY plant ORDER BY ts, reading NULLS FIRST) AS energy
FROM drop_decreasing
