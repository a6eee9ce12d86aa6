-- uses: usable_readings
WITH anchors AS (
    SELECT * FROM (SELECT plant, ts, max(reading) AS reading FROM usable_readings GROUP BY ALL)
    QUALIFY reading = max(reading) OVER (PARTITION BY plant ORDER BY ts)
), hours AS (
    SELECT plant,
        unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM anchors
    GROUP BY plant
), curve AS (
    SELECT h.plant, h.ts,
        CASE WHEN a.ts = h.ts THEN a.reading ELSE a.reading + (b.reading - a.reading)
            * (date_diff('minute', a.ts, h.ts) / date_diff('minute', a.ts, b.ts)) END AS reading,
        a.ts <> h.ts AS is_interpolated
    FROM hours h
    ASOF JOIN anchors a ON h.plant = a.plant AND h.ts >= a.ts
    ASOF JOIN anchors b ON h.plant = b.plant AND h.ts <= b.ts
)
SELECT *, reading - lag(reading) OVER (PARTITION BY plant ORDER BY ts) AS energy FROM curve
