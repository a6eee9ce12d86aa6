-- uses: studied_readings
SELECT plant, ts::DATE AS day,
    first(reading ORDER BY ts, reading) AS first_reading,
    last(reading ORDER BY ts, reading) AS last_reading,
    min(reading) AS min_reading, first(ts ORDER BY reading, ts) AS min_ts,
    max(reading) AS max_reading, first(ts ORDER BY reading DESC, ts) AS max_ts
FROM studied_readings
WHERE reading IS NOT NULL
GROUP BY ALL
