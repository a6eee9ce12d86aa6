-- uses: load_feed
SELECT *
FROM load_feed
WHERE ts >= TIMESTAMPTZ '2024-02-04 15:00:00+00' AND ts < TIMESTAMPTZ '2024-02-11 15:00:00+00'
