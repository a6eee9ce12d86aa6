-- uses: raw_delta
SELECT hour(ts) AS hour_of_day, plant, energy > 50 AS is_peak, energy < 0 AS is_negative, energy
FROM raw_delta
WHERE energy IS NOT NULL AND ts::DATE = (SELECT max(ts::DATE) FROM raw_delta)
