-- uses: parse_timestamps
SELECT plant, ts, reading, max(received_at) OVER (PARTITION BY plant) AS last_received_at
FROM parse_timestamps
WHERE plant IS NOT NULL AND ts IS NOT NULL AND reading IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plant ORDER BY ts DESC, received_at DESC, reading DESC) = 1
