-- uses: parse_timestamps, delivered_readings
WITH arrivals AS (
    SELECT plant, ts, received_at, max(reading) AS reading
    FROM (
        SELECT plant, ts, reading, received_at FROM parse_timestamps
        UNION ALL SELECT plant, ts, reading, received_at FROM delivered_readings
    )
    WHERE plant IS NOT NULL AND ts IS NOT NULL AND isfinite(reading)
    GROUP BY ALL
), changes AS (
    SELECT * FROM arrivals
    QUALIFY reading IS DISTINCT FROM lag(reading) OVER (PARTITION BY plant, ts ORDER BY received_at)
), predecessors AS (
    SELECT plant, ts,
        lag(arg_max(reading, received_at)) OVER (PARTITION BY plant ORDER BY ts) AS baseline
    FROM arrivals
    GROUP BY plant, ts
)
SELECT plant, ts, (row_number() OVER arrival)::INT AS version_no, reading,
    received_at AS valid_from, lead(received_at) OVER arrival AS valid_to,
    coalesce(reading < baseline AND lag(reading) OVER arrival >= baseline, false) AS caused_drop
FROM changes JOIN predecessors USING (plant, ts)
WINDOW arrival AS (PARTITION BY plant, ts ORDER BY received_at)
