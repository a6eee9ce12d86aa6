-- uses: raw_delta
SELECT * FROM raw_delta WHERE ts > TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-02-11 01:00:00'
