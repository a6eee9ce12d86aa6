-- uses: parse_timestamps, delivered_readings
SELECT plant, ts, winner AS reading, received_at,
    CASE WHEN at_start IS NULL THEN 'inserted' WHEN at_start <> winner THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM (
    SELECT plant, ts, last(reading ORDER BY received_at, reading) AS winner,
        last(reading ORDER BY received_at, reading) FILTER (is_start) AS at_start,
        max(received_at) AS received_at
    FROM (
        SELECT plant, ts, reading, received_at, true AS is_start FROM parse_timestamps
        UNION ALL SELECT plant, ts, reading, received_at, false FROM delivered_readings
    )
    WHERE plant IS NOT NULL AND ts IS NOT NULL AND isfinite(reading)
    GROUP BY ALL
)
