-- uses: usable_readings
WITH marked AS (
    SELECT *, row_number() OVER series AS place, max(reading) OVER series AS high,
        lead(ts) OVER series AS next_ts
    FROM usable_readings
    WINDOW series AS (PARTITION BY plant ORDER BY ts, reading)
), low_rows AS (
    SELECT *, place - row_number() OVER (PARTITION BY plant ORDER BY place) AS episode
    FROM marked
    WHERE reading < high
)
SELECT plant, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS row_count,
    max(high) - min(reading) AS max_depth, last(next_ts ORDER BY place) AS recovered_ts
FROM low_rows
GROUP BY plant, episode
