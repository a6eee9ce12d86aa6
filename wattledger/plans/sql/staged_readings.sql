-- uses: masked_delta
SELECT plant, ts, hour(ts) AS hour_of_day, reading, is_decreasing,
    ts::DATE = max(ts::DATE) OVER () AS is_last_day,
    energy, coalesce(energy > 50, false) AS is_peak,
    false AS is_forecast, NULL::DOUBLE AS forecast
FROM masked_delta
WHERE ts > TIMESTAMP '2024-01-01'
