-- uses: usable_readings
SELECT plant, ts, lag(reading) OVER series - reading AS drop_size,
    CASE WHEN lead(reading) OVER series IS NULL THEN 'open'
        WHEN lead(reading) OVER series < lag(reading) OVER series THEN 'stays_low'
        WHEN lag(reading, 2) OVER series <= reading THEN 'out_of_order'
        ELSE 'overwritten' END AS cause
FROM usable_readings
WINDOW series AS (PARTITION BY plant ORDER BY ts, reading)
QUALIFY drop_size > 0
