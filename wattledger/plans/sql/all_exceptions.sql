-- uses: raw_delta
SELECT plant, ts, hour(ts) AS hour_of_day, ts::DATE AS day, energy > 50 AS is_peak,
    energy < 0 AS is_negative, energy
FROM raw_delta
WHERE energy < 0 OR (energy > 50 AND ts > TIMESTAMP '2024-01-01')
