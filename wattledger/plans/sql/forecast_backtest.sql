-- uses: staged_readings
SELECT plant, count(*) AS scored_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    avg(miss) AS bias
FROM (
    SELECT plant, avg(energy) OVER earlier_days - energy AS miss
    FROM staged_readings
    WINDOW earlier_days AS (
        PARTITION BY plant, hour_of_day ORDER BY ts::DATE
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
WHERE miss IS NOT NULL
GROUP BY plant
